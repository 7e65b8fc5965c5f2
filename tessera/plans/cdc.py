"""Change-data topic and people profiles: decode, dead letters, current state, upserts, as-of enrichment.

Messages carry a JSON key ``{"id": n}`` and a JSON value
``{"before", "after", "op", "ts_ms", "source"}``.  Decoding parses the value
once into a variant (``try_parse_json``), so a malformed payload yields a
null instead of an exception and is routed to the dead-letter output with
the first rule it breaks.  A null value is a tombstone: neither a change
nor an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import HOUR, from_millis, in_timestamp_range, micros
from tessera.operators.scan import Prefix, running
from tessera.sources.tables import read_table

PROFILE_FIELDS = ["name", "emailAddress", "creditCard", "city", "state"]
OPS = ["c", "u", "r", "d"]


def _messages(cdc: DataFrame) -> DataFrame:
    """Redelivered copies share (topic, partition, offset) and count once."""
    return cdc.dropDuplicates(["topic", "partition", "offset"])


def _decoded(cdc: DataFrame) -> DataFrame:
    d = _messages(cdc).where(F.col("value").isNotNull())
    text = F.col("value").cast("string")
    v = F.try_parse_json(text)
    op = F.try_variant_get(v, "$.op", "string")
    ts_type = F.schema_of_variant(F.try_variant_get(v, "$.ts_ms", "variant"))
    ts = F.try_variant_get(v, "$.ts_ms", "bigint")
    image = F.when(op == "d", F.try_variant_get(v, "$.before", "variant")).otherwise(
        F.try_variant_get(v, "$.after", "variant")
    )
    image_type = F.schema_of_variant(image)
    key_id = F.try_variant_get(F.try_parse_json(F.col("key").cast("string")), "$.id", "bigint")
    image_id = F.try_variant_get(image, "$.id", "bigint")
    error = (
        F.when(~F.is_valid_utf8(text), F.lit("value is not valid UTF-8"))
        .when(v.isNull(), F.lit("value is not valid JSON"))
        .when(op.isNull() | ~op.isin(*OPS), F.lit("unknown op"))
        .when(ts_type.isNull() | (ts_type != "BIGINT"), F.lit("ts_ms is not an integer"))
        .when(~in_timestamp_range(ts), F.lit("ts_ms is out of range"))
        .when(image_type.isNull() | ~image_type.startswith("OBJECT"), F.lit("row image is not an object"))
        .when(key_id.isNull() | image_id.isNull() | (key_id != image_id), F.lit("row id does not match key"))
    )
    after = F.try_variant_get(v, "$.after", "variant")
    fields = {
        f: F.when(op == "d", F.lit(None).cast("string")).otherwise(F.try_variant_get(after, f"$.{f}", "string"))
        for f in PROFILE_FIELDS
    }
    return d.select(
        "topic", "partition", "offset", "value",
        error.alias("error"),
        image_id.alias("id"),
        op.alias("op"),
        from_millis(ts).alias("change_time"),
        *[c.alias(n) for n, c in fields.items()],
    )


def decode_changes(cdc: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(changes, dead_letters)`` from the raw topic rows."""
    d = _decoded(cdc)
    changes = d.where(F.col("error").isNull()).select(
        "partition", "offset", "id", "op", "change_time", *PROFILE_FIELDS
    )
    dead = d.where(F.col("error").isNotNull()).select("topic", "partition", "offset", "value", "error")
    return changes, dead


def cdc_decode_with_dead_letters_job(spark: SparkSession, folder: str) -> DataFrame:
    return decode_changes(read_table(spark, folder, "cdc_messages"))[0]


_DECODED_CTE = """
m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM cdc_messages WHERE value IS NOT NULL),
j AS (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS v,
             TRY_CAST(json_extract_string(decode(key), '$.id') AS BIGINT) AS key_id FROM m),
k AS (SELECT *, json_extract_string(v, '$.op') AS op,
             CASE WHEN json_extract_string(v, '$.op') = 'd' THEN json_extract(v, '$.before')
                  ELSE json_extract(v, '$.after') END AS image FROM j),
changes AS (
  SELECT partition, "offset", TRY_CAST(json_extract_string(image, '$.id') AS BIGINT) AS id, op,
         (epoch_ms(TRY_CAST(json_extract_string(v, '$.ts_ms') AS BIGINT)) AT TIME ZONE 'UTC') AS change_time,
         CASE WHEN op <> 'd' THEN json_extract_string(v, '$.after.name') END AS name,
         CASE WHEN op <> 'd' THEN json_extract_string(v, '$.after.emailAddress') END AS emailAddress,
         CASE WHEN op <> 'd' THEN json_extract_string(v, '$.after.creditCard') END AS creditCard,
         CASE WHEN op <> 'd' THEN json_extract_string(v, '$.after.city') END AS city,
         CASE WHEN op <> 'd' THEN json_extract_string(v, '$.after.state') END AS state
  FROM k
  WHERE v IS NOT NULL AND op IN ('c', 'u', 'r', 'd')
    AND json_type(v, '$.ts_ms') IN ('BIGINT', 'UBIGINT') AND json_type(image) = 'OBJECT'
    AND TRY_CAST(json_extract_string(image, '$.id') AS BIGINT) = key_id)
"""

CDC_DECODE_WITH_DEAD_LETTERS_SQL = f"WITH {_DECODED_CTE} SELECT * FROM changes"


# ---------------------------------------------------------------- current profiles
def latest_changes(changes: DataFrame) -> DataFrame:
    """The latest valid change per id (greatest offset; an id keeps one partition)."""
    cols = ["op", "change_time", *PROFILE_FIELDS]
    g = changes.groupBy("id").agg(F.max_by(F.struct(*cols), F.col("offset")).alias("c"))
    return g.select("id", *[F.col(f"c.{c}").alias(c) for c in cols])


def current_profiles(cdc: DataFrame) -> DataFrame:
    latest = latest_changes(decode_changes(cdc)[0])
    return latest.where(F.col("op") != "d").select(
        "id", *PROFILE_FIELDS, F.col("change_time").alias("updated_at")
    )


def cdc_current_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return current_profiles(read_table(spark, folder, "cdc_messages"))


_LATEST_CTE = """
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "offset" DESC) AS rn FROM changes) WHERE rn = 1)
"""

CDC_CURRENT_PROFILES_SQL = f"""WITH {_DECODED_CTE}, {_LATEST_CTE}
SELECT id, name, emailAddress, creditCard, city, state, change_time AS updated_at FROM latest WHERE op <> 'd'
"""


# ---------------------------------------------------------------- upsert
def profile_upsert(people: DataFrame, cdc: DataFrame) -> DataFrame:
    """Merge the change log into the snapshot: update, insert, delete by id.

    A full outer join on id; applying the same log again yields the same
    rows, because the latest change per id is a function of the log alone.
    """
    return merge_latest(people, decode_changes(cdc)[0])


def merge_latest(people: DataFrame, changes: DataFrame) -> DataFrame:
    """``people`` with the latest of the decoded ``changes`` of each id applied."""
    latest = latest_changes(changes).select(
        "id", "op", *[F.col(f).alias(f"__c_{f}") for f in PROFILE_FIELDS]
    )
    snap = people.select("id", *PROFILE_FIELDS)
    j = snap.join(latest, "id", "full")
    changed = F.col("op").isNotNull()
    out = j.where(~changed | (F.col("op") != "d")).select(
        "id",
        *[F.when(changed, F.col(f"__c_{f}")).otherwise(F.col(f)).alias(f) for f in PROFILE_FIELDS],
        F.when(changed, F.lit("change")).otherwise(F.lit("snapshot")).alias("source"),
    )
    return out


def people_profile_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile_upsert(read_table(spark, folder, "people"), read_table(spark, folder, "cdc_messages"))


PEOPLE_PROFILE_UPSERT_SQL = f"""WITH {_DECODED_CTE}, {_LATEST_CTE}
SELECT coalesce(l.id, p.id) AS id,
       CASE WHEN l.id IS NOT NULL THEN l.name ELSE p.name END AS name,
       CASE WHEN l.id IS NOT NULL THEN l.emailAddress ELSE p.emailAddress END AS emailAddress,
       CASE WHEN l.id IS NOT NULL THEN l.creditCard ELSE p.creditCard END AS creditCard,
       CASE WHEN l.id IS NOT NULL THEN l.city ELSE p.city END AS city,
       CASE WHEN l.id IS NOT NULL THEN l.state ELSE p.state END AS state,
       CASE WHEN l.id IS NOT NULL THEN 'change' ELSE 'snapshot' END AS source
FROM people p FULL OUTER JOIN latest l ON p.id = l.id
WHERE l.op IS NULL OR l.op <> 'd'
"""


# ---------------------------------------------------------------- trace headers
def messages_with_trace(cdc: DataFrame, header: str = "trace") -> DataFrame:
    m = _messages(cdc)
    hits = F.filter("headers", lambda h: h["key"] == F.lit(header))
    return m.where(F.size(hits) > 0).select(
        "partition", "offset",
        F.lower(F.hex(F.element_at(hits, 1)["value"])).alias("trace_hex"),
        F.size("headers").alias("header_count"),
    )


def cdc_messages_with_trace_job(spark: SparkSession, folder: str) -> DataFrame:
    return messages_with_trace(read_table(spark, folder, "cdc_messages"))


CDC_MESSAGES_WITH_TRACE_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM cdc_messages),
t AS (SELECT *, list_filter(headers, lambda h: h.key = 'trace') AS hits FROM m)
SELECT partition, "offset", lower(hex(hits[1].value)) AS trace_hex, len(headers)::INTEGER AS header_count
FROM t WHERE len(hits) > 0
"""


# ---------------------------------------------------------------- as-of enrichment
def bids_with_bidder_profile_asof(bids: DataFrame, people: DataFrame, cdc: DataFrame) -> DataFrame:
    """Each bid with its bidder's profile as of the bid's event time.

    Bids and changes are unioned into one per-person sequence ordered by time
    (changes before bids at equal times); the latest change so far is a
    running maximum of (change_time, offset, ...) computed with the bucketed
    scan, so a prolific bidder is spread over event-time buckets.  Bids with
    no earlier change fall back to the snapshot.
    """
    changes = decode_changes(cdc)[0]
    ch = changes.select(
        F.col("id").alias("__who"),
        micros("change_time").alias("__t"),
        F.lit(0).alias("__kind"),
        F.struct(
            micros("change_time").alias("t"), F.col("offset").alias("o"), F.col("op").alias("op"),
            F.col("city").alias("city"), F.col("state").alias("state"),
        ).alias("__chg"),
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("auction", "bigint"), ("bidder", "bigint"), ("price", "bigint"), ("dateTime", "timestamp")]],
    )
    b = bids.select(
        F.col("bidder").alias("__who"), micros("dateTime").alias("__t"), F.lit(1).alias("__kind"),
        F.lit(None).cast(ch.schema["__chg"].dataType).alias("__chg"),
        "auction", "bidder", "price", "dateTime",
    )
    u = ch.unionByName(b)
    r = running(
        u, ["__who"], [F.col("__t"), F.col("__kind"), F.col("__chg")],
        F.floor(F.col("__t") / F.lit(24 * HOUR)),
        [Prefix("__last", "max", F.col("__chg"))],
    )
    bid_rows = r.where(F.col("__kind") == 1)
    p = people.select(F.col("id").alias("__pid"), F.col("city").alias("__p_city"), F.col("state").alias("__p_state"))
    j = bid_rows.join(p, bid_rows.bidder == p.__pid, "left")
    has = F.col("__last").isNotNull()
    deleted = has & (F.col("__last.op") == "d")

    def pick(chg: Column, snap: Column) -> Column:
        return F.when(deleted, F.lit(None).cast("string")).when(has, chg).otherwise(snap)

    return j.select(
        "auction", "bidder", "price", "dateTime",
        pick(F.col("__last.city"), F.col("__p_city")).alias("city"),
        pick(F.col("__last.state"), F.col("__p_state")).alias("state"),
        F.when(deleted, F.lit("deleted")).when(has, F.lit("change"))
        .when(F.col("__pid").isNotNull(), F.lit("snapshot")).alias("profile_source"),
    )


def bids_with_bidder_profile_asof_job(spark: SparkSession, folder: str) -> DataFrame:
    return bids_with_bidder_profile_asof(
        read_table(spark, folder, "bids"), read_table(spark, folder, "people"),
        read_table(spark, folder, "cdc_messages"),
    )


BIDS_WITH_BIDDER_PROFILE_ASOF_SQL = f"""WITH {_DECODED_CTE},
b AS (SELECT * FROM bids),
as_of AS (
  SELECT b.auction, b.bidder, b.price, b.dateTime,
         (SELECT {{'op': op, 'city': city, 'state': state}} FROM changes c
          WHERE c.id = b.bidder AND c.change_time <= b.dateTime
          ORDER BY c.change_time DESC, c."offset" DESC LIMIT 1) AS last
  FROM b)
SELECT a.auction, a.bidder, a.price, a.dateTime,
       CASE WHEN a.last IS NOT NULL AND a.last.op = 'd' THEN NULL WHEN a.last IS NOT NULL THEN a.last.city ELSE p.city END AS city,
       CASE WHEN a.last IS NOT NULL AND a.last.op = 'd' THEN NULL WHEN a.last IS NOT NULL THEN a.last.state ELSE p.state END AS state,
       CASE WHEN a.last IS NOT NULL AND a.last.op = 'd' THEN 'deleted' WHEN a.last IS NOT NULL THEN 'change'
            WHEN p.id IS NOT NULL THEN 'snapshot' END AS profile_source
FROM as_of a LEFT JOIN people p ON a.bidder = p.id
"""


# ---------------------------------------------------------------- people
def people_email_domains(people: DataFrame) -> DataFrame:
    email = F.col("emailAddress")
    domain = F.lower(F.trim(F.substring_index(email, "@", -1)))
    domain = F.when(email.contains("@") & (domain != ""), domain)
    return people.select(domain.alias("domain"), "creditCard").groupBy("domain").agg(
        F.count("*").alias("accounts"), F.count("creditCard").alias("with_card")
    )


def people_email_domains_job(spark: SparkSession, folder: str) -> DataFrame:
    return people_email_domains(read_table(spark, folder, "people"))


PEOPLE_EMAIL_DOMAINS_SQL = """
WITH d AS (SELECT lower(trim(string_split(emailAddress, '@')[-1])) AS dm, emailAddress, creditCard FROM people)
SELECT CASE WHEN contains(emailAddress, '@') AND dm <> '' THEN dm END AS domain,
       count(*) AS accounts, count(creditCard) AS with_card
FROM d GROUP BY 1
"""


def profile_rule_failures() -> dict[str, Column]:
    """Format rules of a person row; each column is true when the rule fails."""
    name, email = F.col("name"), F.col("emailAddress")
    card, state = F.col("creditCard"), F.col("state")
    return {
        "name": name.isNull() | (F.trim(name) == ""),
        "email": email.isNotNull() & ~email.rlike(r"^[^@]+@[^@]*\.[^@]*\z"),
        "card": card.isNotNull() & ~card.rlike(r"^[0-9]{4} [0-9]{4} [0-9]{4} [0-9]{4}\z"),
        "state": state.isNull() | ~state.rlike(r"^[A-Z]{2}\z"),
    }


def validate_profiles(people: DataFrame) -> DataFrame:
    fails = profile_rule_failures()
    errors = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in fails.items()]), lambda x: x.isNotNull())
    return people.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def people_profile_validation(people: DataFrame) -> DataFrame:
    return validate_profiles(people).select("id", "valid", "errors")


def split_valid_profiles(people: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their errors)."""
    v = validate_profiles(people)
    return v.where("valid").drop("valid", "errors"), v.where(~F.col("valid")).drop("valid")


def people_profile_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    return people_profile_validation(read_table(spark, folder, "people"))


PEOPLE_PROFILE_VALIDATION_SQL = r"""
WITH e AS (SELECT id, list_filter([
    CASE WHEN name IS NULL OR trim(name) = '' THEN 'name' END,
    CASE WHEN emailAddress IS NOT NULL AND NOT regexp_full_match(emailAddress, '[^@]+@[^@]*\.[^@]*') THEN 'email' END,
    CASE WHEN creditCard IS NOT NULL AND NOT regexp_full_match(creditCard, '[0-9]{4} [0-9]{4} [0-9]{4} [0-9]{4}') THEN 'card' END,
    CASE WHEN state IS NULL OR NOT regexp_full_match(state, '[A-Z]{2}') THEN 'state' END], lambda x: x IS NOT NULL) AS errors
  FROM people)
SELECT id, len(errors) = 0 AS valid, errors FROM e
"""
