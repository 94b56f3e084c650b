"""Station-status feed: stored snapshots (one fetched body per row) to typed station
records and the date-partitioned station history.

Bodies are parsed once with ``try_parse_json`` into variants; bad JSON, non-object bodies
and bodies without an array at ``data.stations`` yield no records instead of failing the
batch. Each record is a ``map<string, variant>`` so absent keys, JSON nulls, numbers and
text stay distinguishable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.dates import epoch_to_local
from lakeloom.functions.json_values import variant_flag, variant_integer, variant_text

# Keys a station record must carry to be kept.
REQUIRED_KEYS = ("station_id", "num_bikes_available", "num_docks_available", "last_reported")
# Keys that must hold integer values in a kept record.
INTEGER_KEYS = REQUIRED_KEYS
# Keys that may be absent but, when present, must hold integers.
OPTIONAL_INTEGER_KEYS = ("num_bikes_disabled", "num_docks_disabled")
REPORT_FORMAT = "yyyy-MM-dd HH:mm:ss"

HISTORY_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("bikes_available", T.LongType()),
    T.StructField("docks_available", T.LongType()),
    T.StructField("total_capacity", T.LongType()),
    T.StructField("is_renting", T.BooleanType()),
    T.StructField("is_returning", T.BooleanType()),
    T.StructField("last_reported_at", T.StringType()),
    T.StructField("fecha_reporte", T.DateType()),
])
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]


def parse_snapshots(snapshots: DataFrame, ok_status: int = 200) -> DataFrame:
    """Snapshot columns plus ``stations``: the array at data.stations, or null when the
    fetch failed or the body is not such a JSON object."""
    doc = F.try_parse_json(F.col("body"))
    stations = F.try_variant_get(doc, "$.data.stations", "array<variant>")
    return snapshots.select(
        "snapshot_id", "feed_url", "fetched_at", "http_status",
        F.when(F.col("http_status") == ok_status, stations).alias("stations"),
    )


def explode_records(parsed: DataFrame, every_snapshot: bool = False) -> DataFrame:
    """One row per element of data.stations: snapshot columns, position, the ``element`` and its
    values by key, ``rec``. With ``every_snapshot``, one without elements gives a row with a null
    position, and ``http_status`` and ``parsed`` are added."""
    more = ["http_status", F.col("stations").isNotNull().alias("parsed")] if every_snapshot else []
    # For an inner explode Spark also filters by the array's size, which would parse each body again.
    rows = parsed.select("snapshot_id", "feed_url", "fetched_at", *more, F.posexplode_outer("stations").alias("position", "element"))
    if not every_snapshot:
        rows = rows.where(F.col("position").isNotNull())
    return rows.select(
        "snapshot_id", "feed_url", "fetched_at", *(["http_status", "parsed"] if every_snapshot else []),
        F.col("position").cast("int"), "element",
        F.try_variant_get("element", "$", "map<string,variant>").alias("rec"),
    )


_VALUE_KEYS = INTEGER_KEYS + OPTIONAL_INTEGER_KEYS + ("is_renting", "is_returning")


def _typed_values(v: Column) -> Column:
    """Which keys of a record are there, and its values by type."""
    return F.struct(
        *[v[k].isNotNull().alias(f"has_{k}") for k in _VALUE_KEYS],
        variant_text(v["station_id"]).alias("station_id_text"),
        *[variant_integer(v[k]).alias(f"i_{k}") for k in INTEGER_KEYS + OPTIONAL_INTEGER_KEYS],
        variant_flag(v["is_renting"]).alias("is_renting"),
        variant_flag(v["is_returning"]).alias("is_returning"),
    )


def classify_records(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Adds the record's class (``skipped``, ``rejected`` or ``typed``), the reject reason
    and every typed field of the station history."""
    more = [c for c in ("http_status", "parsed") if c in records.columns]
    # A JSON null stays a value here; only an absent key gives null.
    values = F.try_variant_get("element", "$", "struct<" + ", ".join(f"{k}: variant" for k in _VALUE_KEYS) + ">")
    staged = records.select("snapshot_id", "feed_url", "fetched_at", *more, "position", F.map_keys("rec").alias("keys"), values.alias("v"))
    # Filters on plain columns would repeat the typing for each use of a value; they don't pass a generator.
    typed = staged.select(
        "snapshot_id", "feed_url", "fetched_at", *more, "position", "keys",
        F.inline(F.transform(F.array("v"), _typed_values)),
    )
    has_all = F.lit(True)
    for k in REQUIRED_KEYS:
        has_all = has_all & F.col(f"has_{k}")
    reason = F.lit(None).cast("string")
    for k in reversed(OPTIONAL_INTEGER_KEYS):
        reason = F.when(F.col(f"has_{k}") & F.col(f"i_{k}").isNull(), F.lit(f"{k}_not_integer")).otherwise(reason)
    for k in reversed(INTEGER_KEYS):
        reason = F.when(F.col(f"i_{k}").isNull(), F.lit(f"{k}_not_integer")).otherwise(reason)
    cls = F.when(~has_all, "skipped").when(reason.isNotNull(), "rejected").otherwise("typed")
    local = epoch_to_local(F.col("i_last_reported"), zone)
    zero = F.lit(0).cast("long")
    capacity = F.try_add(
        F.try_add(F.col("i_num_bikes_available"), F.coalesce(F.col("i_num_bikes_disabled"), zero)),
        F.try_add(F.col("i_num_docks_available"), F.coalesce(F.col("i_num_docks_disabled"), zero)),
    )
    return typed.select(
        "snapshot_id", "feed_url", "fetched_at", *more, "position", "station_id_text",
        F.size("keys").alias("n_keys"), "keys",
        cls.alias("record_class"),
        F.when(has_all, reason).alias("reason"),
        F.col("i_station_id").alias("station_id"),
        F.col("i_num_bikes_available").alias("bikes_available"),
        F.col("i_num_docks_available").alias("docks_available"),
        F.col("i_last_reported").alias("last_reported"),
        capacity.alias("total_capacity"),
        "is_renting", "is_returning",
        local.cast("string").alias("last_reported_at"),
        local.cast("date").alias("fecha_reporte"),
    )


def station_records(snapshots: DataFrame, zone: str = "UTC") -> DataFrame:
    """All station records of the snapshots, classified (see ``classify_records``)."""
    return classify_records(explode_records(parse_snapshots(snapshots)), zone)


def typed_records(snapshots: DataFrame, zone: str = "UTC", strict: bool = False) -> DataFrame:
    """Records that carry the required keys and whose values are all usable.
    ``strict`` raises on the first rejected record instead of routing it away."""
    recs = station_records(snapshots, zone)
    if strict:
        bad = recs.where(F.col("record_class") == "rejected").select("snapshot_id", "position", "reason").first()
        if bad is not None:
            raise ValueError(f"station record rejected: snapshot {bad[0]} position {bad[1]}: {bad[2]}")
    return recs.where(F.col("record_class") == "typed")


def rejected_records(snapshots: DataFrame, zone: str = "UTC") -> DataFrame:
    return station_records(snapshots, zone).where(F.col("record_class") == "rejected").select(
        "snapshot_id", "position", "reason"
    )


def quarantined(snapshots: DataFrame, ok_status: int = 200) -> DataFrame:
    """Everything that the station history can't use, with its reason: ``snapshot_id``, ``position``, ``feed_url``,
    ``reason`` and ``bad_keys``.

    A fetch without a station list is one row with a null position: ``http_status``, ``not_json`` or
    ``no_station_list``. A record is ``missing_key`` if it lacks a required key, else ``bad_value`` if a value is no
    integer, and ``bad_keys`` names the keys. What is left out here are exactly the typed records."""
    doc = F.try_parse_json("body")
    stations = F.try_variant_get(doc, "$.data.stations", "array<variant>")
    fault = F.when(~F.col("http_status").eqNullSafe(ok_status), "http_status").when(doc.isNull(), "not_json").when(stations.isNull(), "no_station_list")
    fetched = snapshots.select("snapshot_id", "feed_url", fault.alias("fault"), stations.alias("stations"))
    records = fetched.select(
        "snapshot_id", "feed_url", "fault", F.posexplode_outer(F.when(F.col("fault").isNull(), F.col("stations"))).alias("position", "element"))
    records = records.withColumn("rec", F.try_variant_get("element", "$", "map<string,variant>"))

    def has(key: str) -> Column:
        return F.coalesce(F.map_contains_key("rec", F.lit(key)), F.lit(False))

    def keys(faulty: dict[str, Column]) -> Column:
        return F.array_compact(F.array(*[F.when(c, F.lit(k)) for k, c in sorted(faulty.items())]))

    bad = {k: variant_integer(F.col("rec")[k]).isNull() for k in INTEGER_KEYS}
    bad |= {k: has(k) & variant_integer(F.col("rec")[k]).isNull() for k in OPTIONAL_INTEGER_KEYS}
    records = records.select("snapshot_id", "feed_url", "position", "fault", keys({k: ~has(k) for k in REQUIRED_KEYS}).alias("missing"), keys(bad).alias("bad"))
    record_fault = F.when(F.col("position").isNotNull(), F.when(F.size("missing") > 0, "missing_key").when(F.size("bad") > 0, "bad_value"))
    none = F.array().cast("array<string>")
    return records.withColumn("reason", F.coalesce("fault", record_fault)).where("reason is not null").select(
        "snapshot_id", F.col("position").cast("int"), "feed_url", "reason",
        F.when(F.col("reason") == "missing_key", F.col("missing")).when(F.col("reason") == "bad_value", F.col("bad")).otherwise(none).alias("bad_keys"))


def history_rows(typed: DataFrame) -> DataFrame:
    """Typed records projected to the station history schema."""
    return typed.select(*[F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMA.fields])


def snapshot_quality(snapshots: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per stored fetch: parsed or not, and records kept, skipped and rejected."""
    records = classify_records(explode_records(parse_snapshots(snapshots), every_snapshot=True), zone)
    found = F.col("position").isNotNull()
    return records.groupBy("snapshot_id", "feed_url", "http_status", "parsed").agg(
        F.count("position").alias("n_records"),
        *[F.count_if(found & (F.col("record_class") == c)).alias(f"n_{c}") for c in ("skipped", "rejected", "typed")],
    )


def key_frequency(snapshots: DataFrame) -> DataFrame:
    """How many records of each feed carry each key, against the feed's record count."""
    recs = explode_records(parse_snapshots(snapshots)).select("feed_url", F.map_keys("rec").alias("keys"))
    per_feed = recs.groupBy("feed_url").agg(F.count(F.lit(1)).alias("n_records"))
    keys = recs.select("feed_url", F.explode("keys").alias("key_name")).groupBy("feed_url", "key_name").agg(
        F.count(F.lit(1)).alias("n_with_key")
    )
    return keys.join(per_feed, "feed_url").select("feed_url", "key_name", "n_with_key", "n_records")


def latest_status(typed: DataFrame) -> DataFrame:
    """Latest record per station by report time, then fetch time, snapshot id and the
    smaller position. A max-by aggregate, so a busy station is combined map-side."""
    t = typed.where(F.col("last_reported_at").isNotNull())
    order = F.struct(F.col("last_reported"), F.col("fetched_at"), F.col("snapshot_id"), -F.col("position"))
    payload = F.struct("bikes_available", "docks_available", "total_capacity", "is_renting", "is_returning",
                       "last_reported_at", "snapshot_id")
    return t.groupBy("station_id").agg(F.max_by(payload, order).alias("s")).select("station_id", "s.*")


def parse_report_time(c: str = "last_reported_at"):
    """The UTC instant of a history row's report text."""
    return F.try_to_timestamp(F.concat(F.col(c), F.lit("Z")), F.lit(REPORT_FORMAT + "X"))


def hourly_availability(history: DataFrame) -> DataFrame:
    from lakeloom.functions.dates import utc_hour

    h = history.where(F.col("last_reported_at").isNotNull()).withColumn("hour", utc_hour(parse_report_time()))
    return h.groupBy("station_id", "hour").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.avg("bikes_available").alias("avg_bikes"),
        F.avg("docks_available").alias("avg_docks"),
        F.min("bikes_available").alias("min_bikes"),
    )


def empty_full_share(history: DataFrame) -> DataFrame:
    return history.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.avg(F.when(F.col("bikes_available") == 0, 1.0).otherwise(0.0)).alias("share_empty"),
        F.avg(F.when(F.col("docks_available") == 0, 1.0).otherwise(0.0)).alias("share_full"),
    )


def outage_episodes(history: DataFrame) -> DataFrame:
    """Unbroken spells of reports in which a station had no bikes (``empty``) or no free docks (``full``).

    Reports follow each other by time, whatever lies between them. ``ended_at`` is the first report
    after the spell, null while it lasts. The two kinds are judged apart and may overlap."""
    in_time = Window.partitionBy("station_id").orderBy("last_reported_at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = {"empty": F.col("bikes_available") == 0, "full": F.col("docks_available") == 0}
    # A spell is known by the number of reports of another kind before it.
    kinds = [F.struct(F.lit(k).alias("kind"), out_of.alias("out"), F.count_if(~out_of).over(so_far).alias("spell"))
             for k, out_of in out.items()]
    reports = history.where(F.col("last_reported_at").isNotNull()).select(
        "station_id", "last_reported_at", F.lead("last_reported_at").over(in_time).alias("next_at"), F.array(*kinds).alias("kinds"))
    return reports.select("station_id", "last_reported_at", "next_at", F.inline("kinds")).where("out").groupBy(
        "station_id", "kind", "spell"
    ).agg(
        F.min("last_reported_at").alias("started_at"),
        F.max("last_reported_at").alias("last_seen_at"),
        F.max_by("next_at", "last_reported_at").alias("ended_at"),
        F.count(F.lit(1)).alias("n_reports"),
    ).drop("spell")


def stale_reports(typed: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    t = typed.where(F.col("last_reported_at").isNotNull()).withColumn(
        "staleness", F.unix_seconds("fetched_at") - F.col("last_reported")
    )
    return t.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("staleness") > threshold_seconds).alias("n_stale"),
        F.max("staleness").alias("max_staleness"),
    )
