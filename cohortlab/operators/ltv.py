"""LTV projection from daily retention and ARPU curves, for every curve at once.

Per curve (rows ordered by ``num_day``, then ``actual_rr``, then
``actual_arpu``, unknown values last), with ``v`` the actual ARPU:

* ``predicted_rr``: 1 on day 1, else ``a * (num_day - 1)^b`` from the
  retention fit; when the curve cannot be fitted, the actual retention
  (unknown as 0) on every row.
* ``predicted_arpu`` ``p``: ``p0 = v0`` (0 if unknown); later rows use the
  mean ``m`` of the known ``v`` among the up to 7 preceding rows (0 if none)
  corrected by the cumulative error ``e = P/A - 1`` of the rows before
  (``A``, ``P``: sums of ``v`` and ``p``; ``e = 0`` for the first two rows or
  when ``A <= 0``): ``p = m * (1 - e)`` when ``v`` is known, else ``m``.
* ``predicted_ltv``: running sum of ``p * predicted_rr``.
* ``required_ltv``: ``(ecpnu / net_rate) * predicted_ltv / last predicted_ltv``
  when the last value is positive, else NULL.

Windows count rows, not days. The ARPU recurrence reads its own output, so it
is a sequential scan over each curve's rows in order; it streams through the
sorted rows of a partition, so a long curve costs time, not memory.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cohortlab.operators.retention_fit import fit_retention, fit_retention_prefixes

# Milestone days of the LTV summary.
MILESTONE_DAYS = (1, 3, 7, 14, 30, 60, 90)
ARPU_HISTORY_ROWS = 7


def _order_key() -> list[Column]:
    """Row order within a curve: num_day, actual_rr, actual_arpu, unknown values last."""
    return [
        F.col("num_day").alias("k_day"),
        F.col("actual_rr").isNull().alias("k_rr_null"),
        F.col("actual_rr").alias("k_rr"),
        F.col("actual_arpu").isNull().alias("k_arpu_null"),
        F.col("actual_arpu").alias("k_arpu"),
    ]


def _keys(batch: pa.RecordBatch, by: list[str]) -> list[tuple]:
    """Curve key of each row of a batch."""
    return list(zip(*(batch.column(c).to_pylist() for c in by), strict=True)) if by else [()] * batch.num_rows


def _with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], [*batch.schema.names, *columns])


def _project(by: list[str]):
    """Scan over rows in curve order, each curve's fit before its rows.

    Only the state of the current curve (its fit, sums, the last seven ARPU
    values, the running LTV) is carried on, so a curve is never held as a whole.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = object()
        a = b = None
        i, P, A, L = 0, 0.0, 0.0, 0.0
        hist: deque = deque(maxlen=ARPU_HISTORY_ROWS)
        for batch in batches:
            out: list[tuple] = []
            values = [batch.column(c).to_pylist() for c in ("_a", "_b", "num_day", "actual_rr", "actual_arpu")]
            for k, fit_a, fit_b, day, rr, v in zip(_keys(batch, by), *values, strict=True):
                if k != key:
                    key, a, b, i, P, A, L = k, None, None, 0, 0.0, 0.0, 0.0
                    hist.clear()
                if fit_b is not None:
                    a, b = fit_a, fit_b
                    continue
                if b is None:
                    rr = rr or 0.0
                else:
                    rr = a * float(day - 1) ** b if day > 1 else 1.0
                if i == 0:
                    p = v or 0.0
                else:
                    seen = [h for h in hist if h is not None]
                    m = sum(seen) / len(seen) if seen else 0.0
                    e = P / A - 1 if (A > 0 and i > 1) else 0.0
                    p = m if v is None else m * (1 - e)
                P += p
                A += v or 0.0
                L += p * rr
                hist.append(v)
                out.append((rr, p, L, i))
                i += 1
            rows = batch.filter(batch.column("_b").is_null()).drop_columns(["_a", "_b"])
            columns = zip(*out, strict=True) if out else [()] * 4
            types = [pa.float64()] * 3 + [pa.int64()]
            yield _with_columns(rows, {n: pa.array(c, t) for n, c, t in zip(_SCANNED, columns, types, strict=True)})

    return scan


def _require(by: list[str], target: float):
    """Scan over rows from the last to the first of each curve: the last LTV comes first."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, last = object(), 0.0
        for batch in batches:
            required = []
            for k, value in zip(_keys(batch, by), batch.column("predicted_ltv").to_pylist(), strict=True):
                if k != key:
                    key, last = k, value
                required.append(target * value / last if last > 0 else None)
            yield _with_columns(batch, {"required_ltv": pa.array(required, pa.float64())})

    return scan


_SCANNED = ("predicted_rr", "predicted_arpu", "predicted_ltv", "row_in_curve")


def project_ltv(
    curves: DataFrame,
    by: Sequence[str] = ("curve_id",),
    ecpnu: float = 50.0,
    net_rate: float = 0.35,
    keep_row_order: bool = False,
    fits: DataFrame | None = None,
    order: Sequence[str] = ("num_day", "actual_rr", "actual_arpu"),
) -> DataFrame:
    """Add ``predicted_rr, predicted_arpu, predicted_ltv, required_ltv`` to every curve row.

    With ``keep_row_order`` the result also carries ``row_in_curve``, the
    zero-based position of the row in its curve's order (it tells repeated
    identical rows apart, e.g. for :func:`ltv_milestones`).

    ``curves`` are typed daily rows (``num_day`` int, ``actual_rr`` and
    ``actual_arpu`` doubles, unknown as NULL) keyed by ``by``.

    ``fits`` replaces the fit of the curves' own retention, ``order`` the columns
    by which the rows of a curve are ordered (unknown values last).

    The rows are shuffled once, by curve, together with one row per curve that
    holds its fit. Two scans follow in the same tasks: one in curve order for
    the projection, one backwards for the share of the last LTV.
    """
    if net_rate == 0:
        raise ValueError("net_rate must not be 0")
    by = list(by)
    fits = (fit_retention(curves, by) if fits is None else fits).where("fitted").select(*by, F.col("a").alias("_a"), F.col("b").alias("_b"))
    rows = curves.unionByName(fits, allowMissingColumns=True)
    places = [F.col("_b").isNull(), *(F.col(c).asc_nulls_last() for c in order)]
    ordered = (rows.repartition(*by) if by else rows.repartition(1)).sortWithinPartitions(*by, *places)
    added = [StructField(c, DoubleType()) for c in _SCANNED[:3]] + [StructField(_SCANNED[3], LongType())]
    # Rows of fits have no values, so every column may be null on the way.
    schema = StructType([StructField(f.name, f.dataType) for f in curves.schema] + added)
    projected = ordered.mapInArrow(_project(by), schema).sortWithinPartitions(*by, F.desc("row_in_curve"))
    schema = StructType([*schema.fields, StructField("required_ltv", DoubleType())])
    out = projected.mapInArrow(_require(by, float(ecpnu) / float(net_rate)), schema)
    others = [c for c in curves.columns if c not in by]
    return out.select(*by, *others, *_SCANNED[:3], "required_ltv", *(["row_in_curve"] if keep_row_order else []))


def ltv_milestones(projection: DataFrame, by: Sequence[str] = ("curve_id",), days: Sequence[int] = MILESTONE_DAYS) -> DataFrame:
    """Per curve and milestone day, the projected row nearest to it.

    Nearest in either direction; ties go to the smaller ``num_day``, then to
    the first row in curve order (``row_in_curve`` when the projection carries
    it). One row may serve several milestones.
    """
    by = list(by)
    value_cols = [c for c in ("num_day", "predicted_rr", "predicted_arpu", "predicted_ltv", "required_ltv") if c in projection.columns]
    targets = projection.withColumn("target_day", F.explode(F.array(*[F.lit(int(d)) for d in days])))
    order = F.struct(
        F.abs(F.col("num_day") - F.col("target_day")).alias("dist"),
        *_order_key(),
        *([F.col("row_in_curve")] if "row_in_curve" in projection.columns else []),
    )
    best = targets.groupBy(*by, "target_day").agg(
        F.min_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("m")
    )
    return best.select(*by, F.col("target_day").cast("int").alias("target_day"), *[F.col("m")[c].alias(c) for c in value_cols])


def projection_errors(curves: DataFrame, known_days: Sequence[int] = (7, 14, 30), by: Sequence[str] = ("curve_id",)) -> DataFrame:
    """Projections from the first ``known_days`` of each curve against the days that followed.

    Rows after the known days keep their place, but their retention and ARPU are
    hidden from the projection. Compared are those that had both. One row per
    ``by`` and ``known_days`` with a compared row: the number of ``days``, the
    revenue per registered player over them (``actual_value``,
    ``predicted_value``) and the ``ratio`` of the two, null without revenue.
    """
    keys = [*by, "known_days"]
    hidden = F.col("num_day") > F.col("known_days")
    parts = curves.select(*by, "num_day", F.col("actual_rr").alias("rr"), F.col("actual_arpu").alias("arpu"), F.explode(F.array(*map(F.lit, known_days))).alias("known_days"))
    known = parts.select(*keys, "num_day", "rr", "arpu", F.when(~hidden, F.col("rr")).alias("actual_rr"), F.when(~hidden, F.col("arpu")).alias("actual_arpu"))
    fits = fit_retention_prefixes(curves, known_days, by)
    projected = project_ltv(known, keys, fits=fits, order=("num_day", "rr", "arpu"))
    compared = projected.where(hidden & F.col("rr").isNotNull() & F.col("arpu").isNotNull())
    sums = compared.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"), F.sum(F.col("arpu") * F.col("rr")).alias("actual_value"),
        F.sum(F.col("predicted_arpu") * F.col("predicted_rr")).alias("predicted_value"),
    )
    return sums.withColumn("ratio", F.when(F.col("actual_value") != 0, F.col("predicted_value") / F.col("actual_value")))
