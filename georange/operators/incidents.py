"""Incident reports: validation, typed ingest, current versions, update lags and points.

Raw incident rows are delivered as text, with malformed dates, missing codes,
zero coordinates, later versions of earlier records and exact repeats.  Every
operator here is a projection, a filter or a partially-aggregated group-by, so
nothing depends on row order and a hot key (one beat, one record) is reduced
map-side before any shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from georange.functions.parsing import decimal_or_null, strip_ws
from georange.functions.timeparse import lag_days, parse_incident_timestamp
from georange.sources.tables import INCIDENTS_SCHEMA

INCIDENT_COLUMNS = [f.name for f in INCIDENTS_SCHEMA.fields]


def _blank_to_null(c: Column) -> Column:
    t = strip_ws(c)
    return F.when(t != "", t)


def _as_int(c: Column) -> Column:
    """Integer from a typed or text column; unparsable text becomes null."""
    return strip_ws(c.cast("string")).try_cast("int")


# -- filters -----------------------------------------------------------------

def complete_rows(incidents: DataFrame) -> DataFrame:
    """Rows with a value in every column (an empty string is a value)."""
    return incidents.na.drop(how="any", subset=INCIDENT_COLUMNS)


def nonempty_codes(incidents: DataFrame) -> DataFrame:
    """Rows whose beat and district are present and not the empty string."""
    cond = F.col("beat").isNotNull() & (F.col("beat") != "") & F.col("district").isNotNull() & (F.col("district") != "")
    return incidents.where(cond)


def valid_coordinates(incidents: DataFrame) -> DataFrame:
    """Rows with both planar coordinates present and non-zero."""
    x, y = F.col("x_coordinate"), F.col("y_coordinate")
    return incidents.where(x.isNotNull() & y.isNotNull() & (x != 0) & (y != 0))


def missing_case_numbers(incidents: DataFrame) -> DataFrame:
    """Rows lacking a case number, flagged null or blank."""
    c = F.col("case_number")
    return incidents.where(c.isNull() | (strip_ws(c) == "")).select(
        "record_id", "date", "primary_type", c.isNull().alias("is_null")
    )


def bootstrap_sample(incidents: DataFrame, fraction: float = 0.01, seed: int = 11) -> DataFrame:
    """A with-replacement (Poisson) sample of about ``fraction`` of the rows."""
    return incidents.sample(withReplacement=True, fraction=fraction, seed=seed)


# -- dates and lags --------------------------------------------------------------

def with_timestamps(incidents: DataFrame) -> DataFrame:
    return incidents.withColumn("occurred_at", parse_incident_timestamp(F.col("date"))).withColumn(
        "updated_at", parse_incident_timestamp(F.col("updated_on"))
    )


def parse_timestamps(incidents: DataFrame) -> DataFrame:
    """``record_id, occurred_at, updated_at`` parsed strictly in UTC; bad text -> null."""
    return with_timestamps(incidents).select("record_id", "occurred_at", "updated_at")


def update_lag(c_date: Column, c_updated: Column) -> Column:
    return lag_days(parse_incident_timestamp(c_date), parse_incident_timestamp(c_updated))


def lag_days_per_row(incidents: DataFrame) -> DataFrame:
    """``record_id, lag_days`` for every row; null when either date is unparsable."""
    return incidents.select("record_id", update_lag(F.col("date"), F.col("updated_on")).alias("lag_days"))


def update_lag_points(incidents: DataFrame) -> DataFrame:
    """Complete rows -> ``x, y, time_to_update`` (coordinates unchanged, lag in days)."""
    return complete_rows(incidents).select(
        _as_int(F.col("x_coordinate")).alias("x"),
        _as_int(F.col("y_coordinate")).alias("y"),
        update_lag(F.col("date"), F.col("updated_on")).alias("time_to_update"),
    )


def prepare_points(incidents: DataFrame, lo: float = -0.5, hi: float = 0.5) -> DataFrame:
    """Valid-coordinate rows as min-max scaled points with their update lag.

    ``x`` and ``y`` are scaled to [lo, hi] by the extremes over the kept rows
    (one aggregate; a single row reaches the driver); a constant coordinate
    maps to the midpoint.
    """
    kept = valid_coordinates(
        incidents.withColumn("x_coordinate", _as_int(F.col("x_coordinate"))).withColumn(
            "y_coordinate", _as_int(F.col("y_coordinate"))
        )
    )
    s = kept.agg(
        F.min("x_coordinate").alias("x0"), F.max("x_coordinate").alias("x1"),
        F.min("y_coordinate").alias("y0"), F.max("y_coordinate").alias("y1"),
    ).first()
    mid = (lo + hi) / 2.0

    def scale(c: str, mn, mx) -> Column:
        if mn is None or mn == mx:
            return F.lit(mid)
        return (F.col(c).cast("double") - F.lit(float(mn))) / F.lit(float(mx - mn)) * F.lit(hi - lo) + F.lit(lo)

    return kept.select(
        "record_id",
        scale("x_coordinate", s["x0"], s["x1"]).alias("x"),
        scale("y_coordinate", s["y0"], s["y1"]).alias("y"),
        update_lag(F.col("date"), F.col("updated_on")).alias("update_in_days"),
    )


# -- typed ingest ----------------------------------------------------------------

def ingest(incidents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into ``(typed, quarantine)``.

    A row is valid when its case number is non-blank, its date parses strictly
    and both coordinates are present and non-zero.  The quarantine keeps the
    raw columns plus ``reason``, the first rule the row fails.
    """
    x, y = _as_int(F.col("x_coordinate")), _as_int(F.col("y_coordinate"))
    occurred = parse_incident_timestamp(F.col("date"))
    reason = (
        F.when(F.col("case_number").isNull() | (strip_ws(F.col("case_number")) == ""), F.lit("missing_case_number"))
        .when(occurred.isNull(), F.lit("bad_date"))
        .when(x.isNull() | y.isNull() | (x == 0) | (y == 0), F.lit("bad_coordinates"))
    )
    staged = incidents.withColumn("_reason", reason)
    typed = staged.where(F.col("_reason").isNull()).select(
        F.col("record_id").cast("long").alias("record_id"),
        "case_number",
        occurred.alias("occurred_at"),
        parse_incident_timestamp(F.col("updated_on")).alias("updated_at"),
        x.alias("x_coordinate"),
        y.alias("y_coordinate"),
        _blank_to_null(F.col("beat")).alias("beat"),
        _blank_to_null(F.col("district")).alias("district"),
        F.upper(_blank_to_null(F.col("primary_type"))).alias("primary_type"),
        "description",
    )
    quarantine = staged.where(F.col("_reason").isNotNull()).select(
        *INCIDENT_COLUMNS, F.col("_reason").alias("reason")
    )
    return typed, quarantine


# -- current versions ------------------------------------------------------------

def latest_versions(incidents: DataFrame, description: bool = True) -> DataFrame:
    """One current row per ``record_id``: the greatest parsed update wins.

    ``max`` over a struct led by the update instant keeps the latest version
    (a null instant sorts lowest) with partial aggregation, so a record with
    many deliveries is reduced before the shuffle.  ``versions`` counts the
    rows of the record.  Reports that do not show the long descriptions leave
    them out with ``description=False``; as they rank last in the struct, the
    other columns stay the same.
    """
    rest = [c for c in INCIDENT_COLUMNS if c != "record_id" and (description or c != "description")]
    best = F.max(F.struct(parse_incident_timestamp(F.col("updated_on")).alias("updated_at"), *[F.col(c) for c in rest]))
    agg = incidents.groupBy("record_id").agg(best.alias("_b"), F.count(F.lit(1)).alias("versions"))
    return agg.select(
        "record_id",
        "_b.case_number",
        "_b.date",
        "_b.updated_on",
        "_b.updated_at",
        "_b.x_coordinate",
        "_b.y_coordinate",
        "_b.beat",
        "_b.district",
        "_b.primary_type",
        *(["_b.description"] if description else []),
        "versions",
    )


def lag_by_district(current: DataFrame) -> DataFrame:
    """Per trimmed district: current incidents, those with a lag, mean and max lag."""
    lag = update_lag(F.col("date"), F.col("updated_on"))
    d = strip_ws(F.col("district"))
    rows = current.select(d.alias("district"), lag.alias("lag_days")).where(
        F.col("district").isNotNull() & (F.col("district") != "")
    )
    return rows.groupBy("district").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count("lag_days").alias("with_lag"),
        F.avg("lag_days").alias("mean_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
    )


def lag_quantiles(current: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate lag percentiles per upper-cased category (one sketch per group)."""
    lag = update_lag(F.col("date"), F.col("updated_on"))
    cat = F.upper(strip_ws(F.col("primary_type")))
    rows = current.select(cat.alias("category"), lag.alias("lag_days")).where(
        F.col("lag_days").isNotNull() & F.col("category").isNotNull() & (F.col("category") != "")
    )
    q = F.percentile_approx("lag_days", list(probabilities), accuracy)
    agg = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "category", "n", *[F.col("_q")[i].alias(f"p{round(p * 100)}") for i, p in enumerate(probabilities)]
    )


# -- numeric codes ---------------------------------------------------------------

def numeric_codes(incidents: DataFrame) -> DataFrame:
    """Rows whose beat and district both parse as decimal numbers, with those numbers."""
    return (
        incidents.withColumn("beat_num", decimal_or_null(F.col("beat")))
        .withColumn("district_num", decimal_or_null(F.col("district")))
        .where(F.col("beat_num").isNotNull() & F.col("district_num").isNotNull())
    )


def code_zscores(incidents: DataFrame) -> DataFrame:
    """``record_id, z_beat, z_district`` with population standard deviations.

    When a deviation is 0 the value is only centred.
    """
    from georange.operators.scaling import zscore_scale

    rows = numeric_codes(incidents).select("record_id", "beat_num", "district_num")
    z = zscore_scale(rows, ["beat_num", "district_num"])
    return z.select("record_id", F.col("beat_num").alias("z_beat"), F.col("district_num").alias("z_district"))


# -- current-state table -----------------------------------------------------------

_CURRENT_FIELDS = ["updated_at", "case_number", "date", "updated_on", "x_coordinate", "y_coordinate",
                   "beat", "district", "primary_type", "description"]


def merge_current(rows: DataFrame) -> DataFrame:
    """Merge current-state rows (with ``bucket`` and ``versions``) into one row per record.

    The same partially-aggregated ``max`` over a struct led by ``updated_at``
    as :func:`latest_versions`; version counts add up.
    """
    agg = rows.groupBy("bucket", "record_id").agg(
        F.max(F.struct(*[F.col(c) for c in _CURRENT_FIELDS])).alias("_b"),
        F.sum("versions").cast("long").alias("versions"),
    )
    return agg.select(
        "bucket", "record_id", "_b.case_number", "_b.date", "_b.updated_on", "_b.updated_at", "_b.x_coordinate",
        "_b.y_coordinate", "_b.beat", "_b.district", "_b.primary_type", "_b.description", "versions",
    )


def _record_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("record_id"), F.lit(buckets)).cast("int")


def _delivery_summary(rows: DataFrame, buckets: int) -> tuple[str, list[int]]:
    """Digest of the rows of a delivery, whatever their order and files, and the buckets of its records."""
    parts = [part for c in INCIDENT_COLUMNS for part in (F.col(c).isNull(), F.col(c))]
    total = F.sum(F.xxhash64(*parts).cast("decimal(38,0)"))
    row = rows.agg(F.count(F.lit(1)), total, F.collect_set(_record_bucket(buckets))).first()
    return f"{row[0]:x}.{int(row[1] or 0) % (1 << 64):016x}", row[2]


def _state_versions(fs, root: str) -> list[str]:
    return sorted(n for n in fs.list(root) if n.startswith("v=") and fs.is_committed(f"{root}/{n}"))


def upsert_current_state(deliveries: DataFrame, table: str, delivery_id: str, buckets: int = 64) -> str:
    """Apply one delivery of raw incident rows to a current-state table folder.

    Records lie in ``buckets`` hash buckets (the number is fixed by the first
    delivery), and a delivery rewrites only the buckets of its own records.
    Their new rows go to a folder of their own below ``table/rows``; then a
    version, ``table/v=<seq>-<delivery id>~<digest of its rows>``, is committed
    that lists where every bucket lies.  Readers take the newest version, so
    they see the state before the delivery or after it.  A delivery that stops
    earlier leaves rows that no version lists.  A delivery already applied
    changes nothing, told by its id or, under another id, by its rows.  Apply
    one delivery at a time.  Returns the path of the current version, to be
    read with :func:`read_current_state`.
    """
    from georange.sources.sinks import HadoopFS, write_table

    spark = deliveries.sparkSession
    fs = HadoopFS(spark)
    root = table.rstrip("/")
    versions = _state_versions(fs, root)
    applied = [n.split("-", 1)[1].rpartition("~") for n in versions]
    if delivery_id in [name for name, _, _ in applied]:
        return f"{root}/{versions[-1]}"
    places, seq = {}, 1
    if versions:
        listed = spark.read.parquet(f"{root}/{versions[-1]}").collect()
        places, buckets = {r.bucket: r.place for r in listed if r.place}, listed[0].buckets
        seq = int(versions[-1][2:].split("-", 1)[0]) + 1
    rows = deliveries.select(*INCIDENT_COLUMNS)
    digest, touched = _delivery_summary(rows, buckets)
    if digest in [d for _, _, d in applied]:
        return f"{root}/{versions[-1]}"
    state = latest_versions(rows)
    old = [f"{root}/{places[b]}" for b in touched if b in places]
    if old:
        state = state.unionByName(spark.read.parquet(*old))
    # Dealt out by bucket first, so that the merge and the files need no second shuffle.
    merged = merge_current(state.withColumn("bucket", _record_bucket(buckets)).repartition("bucket"))
    written = f"rows/{seq:09d}-{uuid.uuid4().hex[:12]}"
    merged.write.partitionBy("bucket").parquet(f"{root}/{written}")
    for name in fs.list(f"{root}/{written}"):
        if name.startswith("bucket="):
            places[int(name[len("bucket="):])] = f"{written}/{name}"
    version = f"{root}/v={seq:09d}-{delivery_id}~{digest}"
    listed = [(buckets, b, place) for b, place in sorted(places.items())] or [(buckets, None, None)]
    write_table(spark.createDataFrame(listed, "buckets int, bucket int, place string").coalesce(1), version)
    return version


def read_current_state(spark: SparkSession, table: str) -> DataFrame:
    """The newest committed state: one row per record, with the number of its ``versions``."""
    from georange.sources.sinks import HadoopFS

    root = table.rstrip("/")
    versions = _state_versions(HadoopFS(spark), root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table}")
    places = [f"{root}/{r.place}" for r in spark.read.parquet(f"{root}/{versions[-1]}").collect() if r.place]
    if places:
        return spark.read.parquet(*places)
    return latest_versions(spark.createDataFrame([], INCIDENTS_SCHEMA))
