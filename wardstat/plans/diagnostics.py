"""Landing-table diagnostics: cast failures, duplicates, id and text variants, load audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.functions.casts import safe_date, safe_decimal, safe_int
from wardstat.functions.text import normalize_spaces
from wardstat.operators.latest import stored_latest
from wardstat.operators.relational import BROADCAST_ROWS, small_side
from wardstat.plans.staging import measure_domain, measure_type
from wardstat.session import setting, settled
from wardstat.spec import LANDING_COLUMNS, LOAD_STAMP, PIVOT_IDS, RESPONSE_KEYS, RESPONSE_TIEBREAK

# Typed landing columns and the staging cast each one goes through.
CAST_RULES = [
    ("star_rating", safe_int),
    ("answer_percent", safe_decimal),
    ("linear_mean_value", safe_decimal),
    ("completed_surveys", safe_int),
    ("response_rate_pct", safe_decimal),
    ("start_date", safe_date),
    ("end_date", safe_date),
]


def cast_failure_profile(landing: DataFrame) -> DataFrame:
    """Per typed column: non-NULL texts, how many fail the staging cast, and the commonest failure.

    The seven columns are unpivoted and grouped by (column, text) first, with partial
    counts before the shuffle. Survey values repeat a lot, so the casts then run once per
    distinct text instead of once per row. The example is the failing text with most
    rows, then the smallest text.
    """
    spark = landing.sparkSession
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c, _ in CAST_RULES])
    texts = (
        landing.select(F.explode(cells).alias("x"))
        .select("x.*")
        .where(F.col("text").isNotNull())
        .groupBy("column_name", "text")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    fails = None
    for c, fn in CAST_RULES:
        cond = F.col("column_name") == F.lit(c)
        fails = F.when(cond, fn("text").isNull()) if fails is None else fails.when(cond, fn("text").isNull())
    texts = texts.withColumn("bad", fails)
    per = texts.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("non_null"),
        F.sum(F.when(F.col("bad"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("failed"),
        F.min(F.when(F.col("bad"), F.struct((-F.col("n")).alias("neg"), F.col("text").alias("text")))).alias("best"),
    )
    names = spark.createDataFrame([(c,) for c, _ in CAST_RULES], "column_name string")
    return names.join(per, "column_name", "left").select(
        "column_name",
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        F.col("best.text").alias("example"),
    )


def landing_exact_duplicates(landing: DataFrame) -> DataFrame:
    """Groups of landing rows equal in all 23 columns, with their copy counts.

    Rows are counted by a hash first. Only those whose hash repeats are compared in full.
    """
    marked = landing.withColumn("__hash", F.xxhash64(*LANDING_COLUMNS))
    repeated = settled(marked.groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__hash"))
    if repeated.count() <= BROADCAST_ROWS:
        landing = marked.join(F.broadcast(repeated), "__hash", "left_semi")
    return (
        landing.groupBy(*LANDING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("facility_id", "survey_measure_id", LOAD_STAMP, "copies")
    )


def facility_id_zero_variants(landing: DataFrame) -> DataFrame:
    """Pairs (short_id, full_id) where stripping full_id's leading zeros gives short_id."""
    ids = landing.where(F.col("facility_id").isNotNull()).groupBy("facility_id").agg(F.count(F.lit(1)).alias("n"))
    stripped = F.regexp_replace(F.col("facility_id"), "^0+", "")
    full = ids.where(F.col("facility_id").startswith("0")).select(
        F.col("facility_id").alias("full_id"),
        F.when(stripped == "", F.lit("0")).otherwise(stripped).alias("short_id"),
        F.col("n").alias("full_rows"),
    ).where(F.col("short_id") != F.col("full_id"))
    short = ids.select(F.col("facility_id").alias("short_id"), F.col("n").alias("short_rows"))
    return full.join(short, "short_id").select("short_id", "full_id", "short_rows", "full_rows")


def facility_name_variants(landing: DataFrame) -> DataFrame:
    """Facilities with several raw names that differ only in case or white space."""
    names = (
        landing.where(F.col("facility_id").isNotNull() & F.col("facility_name").isNotNull())
        .groupBy("facility_id", "facility_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("normalized_name", normalize_spaces("facility_name"))
    )
    return (
        names.groupBy("facility_id", "normalized_name")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
        .where(F.col("variants") >= 2)
        .select("facility_id", "normalized_name", F.col("variants").cast("bigint"), F.col("rows").cast("bigint"))
    )


def restored_measure_id(known_ids: list[str]) -> Column:
    """The known id that a measure id matches only after trimming and upper-casing, else NULL."""
    canon = F.upper(F.regexp_replace(F.col("survey_measure_id"), r"^\s+|\s+$", ""))
    return F.when(~F.col("survey_measure_id").isin(*known_ids) & canon.isin(*known_ids), canon)


def repaired_ids(landing: DataFrame) -> DataFrame:
    """The landing rows with damaged facility and measure ids restored.

    A facility id without its leading zeros is restored where only one full id is possible;
    otherwise the row is `ambiguous`. `repaired` tells rows with a changed id.

    The few damaged ids are sent to every task, so the log itself is not shuffled.
    """
    full = facility_id_zero_variants(landing).groupBy(F.col("short_id").alias("facility_id")).agg(
        F.min("full_id").alias("__full"), (F.count(F.lit(1)) > 1).alias("__several")
    )
    full = small_side(settled(full), BROADCAST_ROWS)
    ambiguous = F.coalesce("__several", F.lit(False))
    facility, measure = F.when(~ambiguous, F.col("__full")), restored_measure_id(PIVOT_IDS)
    restored = {"facility_id": facility, "survey_measure_id": measure}
    return landing.join(full, "facility_id", "left").select(
        *[F.coalesce(restored[c], F.col(c)).alias(c) if c in restored else F.col(c) for c in LANDING_COLUMNS],
        (facility.isNotNull() | measure.isNotNull()).alias("repaired"),
        ambiguous.alias("ambiguous"),
    )


def write_repaired(landing: DataFrame, path: str) -> DataFrame:
    """Write the repaired log to `path`, ambiguous rows in a folder of their own for review; read it back."""
    rows = repaired_ids(landing)
    # With a writer open for either folder, Spark need not sort the whole log by folder first.
    with setting(landing.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "2"):
        rows.write.mode("overwrite").partitionBy("ambiguous").parquet(path)
    return landing.sparkSession.read.schema(rows.schema).parquet(path)


def measure_id_variants(landing: DataFrame, known_ids: list[str] = PIVOT_IDS) -> DataFrame:
    """Raw measure ids that match a pivot id only after trimming and upper-casing."""
    canon = restored_measure_id(known_ids)
    rows = landing.where(canon.isNotNull())
    return rows.groupBy(F.col("survey_measure_id").alias("raw_id")).agg(
        F.first(canon).alias("canonical_id"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("facility_id").alias("facilities"),
    )


def measure_question_rewordings(measures: DataFrame, landing: DataFrame) -> DataFrame:
    """Measure ids with more than one question or answer text, with first and last load seen."""
    many = (
        measures.where(F.col("measure_id").isNotNull())
        .groupBy("measure_id")
        .agg(F.count(F.lit(1)).alias("texts"))
        .where(F.col("texts") > 1)
    )
    seen = (
        landing.where(F.col("survey_measure_id").isNotNull())
        .groupBy(F.col("survey_measure_id").alias("measure_id"))
        .agg(F.min(LOAD_STAMP).alias("first_seen"), F.max(LOAD_STAMP).alias("last_seen"))
    )
    return many.join(seen, "measure_id", "left").select("measure_id", "texts", "first_seen", "last_seen")


def unlisted_measure_usage(responses: DataFrame, known_ids: list[str] = PIVOT_IDS) -> DataFrame:
    """Measures in the latest responses that no scorecard column maps, with their usage."""
    r = responses.where(F.col("survey_measure_id").isNotNull() & ~F.col("survey_measure_id").isin(*known_ids))
    valued = F.col("star_rating").isNotNull() | F.col("answer_percent").isNotNull() | F.col("linear_mean_value").isNotNull()
    return r.groupBy("survey_measure_id").agg(
        F.count_distinct("facility_id").alias("facilities"),
        F.count(F.when(valued, F.lit(1))).alias("valued"),
    ).select("survey_measure_id", measure_domain("survey_measure_id").alias("measure_domain"), "facilities", "valued")


def footnote_suppression_summary(landing: DataFrame) -> DataFrame:
    """How often latest raw rows carry a footnote, by measure type and footnote text."""
    # While the log is ranked, the few footnote texts stand as their hash: that keeps its rows short and of fixed width.
    text = F.coalesce("answer_percent_footnote", "star_rating_footnote")
    note = F.when(text.isNotNull(), F.xxhash64(text))
    texts = landing.where(text.isNotNull()).select(note.alias("note"), text.alias("footnote")).distinct()
    valued = safe_int("star_rating").isNotNull() | safe_decimal("answer_percent").isNotNull() | safe_decimal("linear_mean_value").isNotNull()
    kept = stored_latest(landing, RESPONSE_KEYS, LOAD_STAMP, RESPONSE_TIEBREAK, {"note": note, "valued": valued})
    counts = kept.where("note IS NOT NULL").groupBy(measure_type("survey_measure_id").alias("measure_type"), "note").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("valued").alias("valued")
    )
    return counts.join(texts, "note").select("measure_type", "footnote", "rows", "valued")


def release_summary(landing: DataFrame) -> DataFrame:
    """Per survey period in landing: facilities, loads, rows, first and last load."""
    t = landing.select(
        safe_date("start_date").alias("survey_start_date"),
        safe_date("end_date").alias("survey_end_date"),
        "facility_id",
        LOAD_STAMP,
    )
    return t.groupBy("survey_start_date", "survey_end_date").agg(
        F.count_distinct("facility_id").alias("facilities"),
        F.count_distinct(LOAD_STAMP).alias("loads"),
        F.count(F.lit(1)).alias("rows"),
        F.min(LOAD_STAMP).alias("first_loaded"),
        F.max(LOAD_STAMP).alias("last_loaded"),
    )


def load_reconciliation(load_log: DataFrame, landing: DataFrame) -> DataFrame:
    """Loader row counts per load instant against the landing rows stamped with it."""
    logged = (
        load_log.where(F.col("status") == "LOADED")
        .groupBy(F.col("last_load_time").alias("load_time"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("row_count").alias("logged_rows"))
    )
    landed = (
        landing.where(F.col(LOAD_STAMP).isNotNull())
        .groupBy(F.col(LOAD_STAMP).alias("load_time"))
        .agg(F.count(F.lit(1)).alias("landing_rows"))
    )
    j = logged.join(landed, "load_time", "full_outer")
    return j.select(
        "load_time",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("logged_rows", F.lit(0)).cast("bigint").alias("logged_rows"),
        F.coalesce("landing_rows", F.lit(0)).cast("bigint").alias("landing_rows"),
    ).withColumn("matched", F.col("logged_rows") == F.col("landing_rows"))


def facility_link_keys(landing: DataFrame, min_phone_digits: int = 7) -> DataFrame:
    """(facility_id, key) pairs linking ids that share a phone number or an address.

    Phones are reduced to their digits (at least `min_phone_digits`); addresses are
    trimmed, white space collapsed and upper-cased, and paired with the first five
    characters of the ZIP code. Each distinct contact of a facility is cleaned once, not on every row.
    """
    contact = ["facility_id", "telephone_number", "address", "zip_code"]
    rows = settled(landing.where(F.col("facility_id").isNotNull()).select(*contact).distinct())
    digits = F.regexp_replace(F.col("telephone_number"), "[^0-9]", "")
    phone = rows.where(F.length(digits) >= min_phone_digits).select(
        "facility_id", F.concat(F.lit("P|"), digits).alias("key")
    )
    address = F.upper(F.trim(F.regexp_replace(F.col("address"), r"(?U)\s+", " ")))
    place = rows.where(F.col("address").isNotNull() & F.col("zip_code").isNotNull()).select(
        "facility_id", F.concat(F.lit("A|"), address, F.lit("|"), F.substring("zip_code", 1, 5)).alias("key")
    )
    return settled(phone.unionByName(place).distinct())


def facility_entity_resolution(landing: DataFrame) -> DataFrame:
    """Group facility ids that probably name the same hospital (shared phone or address).

    Groups are connected components over the shared keys; group_id is the smallest id of
    the group and singletons form their own group.
    """
    from wardstat.operators.graph import connected_components

    ids = landing.where(F.col("facility_id").isNotNull()).select("facility_id").distinct()
    comp = connected_components(facility_link_keys(landing), node="facility_id", key="key")
    labeled = ids.join(comp, "facility_id", "left").select(
        "facility_id", F.coalesce(F.col("component"), F.col("facility_id")).alias("group_id")
    )
    sizes = labeled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labeled.join(sizes, "group_id").select("facility_id", "group_id", "group_size")
