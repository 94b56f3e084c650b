"""Customer records of the CRM and both shops: canonical contact keys and deterministic
entity resolution under one ``customer_unified_id``.

Records with an equal email or phone are one customer, and so is whatever they reach over
other records. Keys held by one record are dropped first, and all records of a key are tied
to the smallest one, so a key shared by very many records costs one group, never their
pairs. ``links.smallest_reachable`` then settles the chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.text import normalize_email, normalize_person_name, normalize_phone
from lakeloom.operators.links import smallest_reachable
from lakeloom.session import checkpointed

CONTACT_COLUMNS = ["source", "source_id", "email_norm", "phone_norm", "name_norm"]


def latest_crm_contacts(crm: DataFrame) -> DataFrame:
    """Latest version per crm_id; overlapping export pages collapse (equal versions)."""
    cols = [c for c in crm.columns if c != "crm_id"]
    return (
        crm.groupBy("crm_id").agg(F.max_by(F.struct(*cols), F.col("updated_at")).alias("_v"))
        .select("crm_id", "_v.*").select(*crm.columns)
    )


def contact_changes(crm: DataFrame) -> DataFrame:
    """Change events of CRM contacts: ``insert`` for a contact's first version, then ``update`` with the
    names of the fields that differ from the version before, or ``no_change``. Repeated rows of
    overlapping export pages are one version; values compare exactly, and null equals null."""
    fields = [c for c in crm.columns if c not in ("crm_id", "updated_at", "extracted_at")]
    versions = crm.dropDuplicates(["crm_id", "updated_at"]).select("crm_id", "updated_at", F.struct(*fields).alias("now"))
    before = F.lag("now").over(Window.partitionBy("crm_id").orderBy("updated_at"))
    rows = versions.withColumn("before", before)
    changed = F.array(*[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in fields])
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(changed))
    event = F.when(F.col("before").isNull(), "insert").when(F.size("changed_fields") > 0, "update").otherwise("no_change")
    return rows.withColumn("changed_fields", changed).select("crm_id", "updated_at", event.alias("event"), "changed_fields")


def contact_history(crm: DataFrame) -> DataFrame:
    """One validity interval per contact version (slowly changing history)."""
    versions = crm.dropDuplicates(["crm_id", "updated_at"])
    nxt = F.lead("updated_at").over(Window.partitionBy("crm_id").orderBy("updated_at"))
    return versions.select(
        "crm_id", F.col("updated_at").alias("valid_from"), nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"), "email", "phone", "segment", "city", "postal_code",
    )


def contact_records(crm_latest: DataFrame, shop_a: DataFrame, shop_b: DataFrame) -> DataFrame:
    """Every customer record of the three sources with normalized email, phone and name."""
    crm = crm_latest.select(
        F.lit("crm").alias("source"), F.col("crm_id").alias("source_id"),
        normalize_email("email").alias("email_norm"), normalize_phone("phone").alias("phone_norm"),
        normalize_person_name(F.concat_ws(" ", "first_name", "last_name")).alias("name_norm"),
    )
    a = shop_a.select(
        F.lit("shop_a").alias("source"), F.col("cust_no").alias("source_id"),
        normalize_email("email_address").alias("email_norm"), normalize_phone("phone_number").alias("phone_norm"),
        normalize_person_name("full_name").alias("name_norm"),
    )
    b = shop_b.select(
        F.lit("shop_b").alias("source"), F.col("id").alias("source_id"),
        normalize_email("contact_email").alias("email_norm"), normalize_phone("mobile").alias("phone_norm"),
        normalize_person_name("name").alias("name_norm"),
    )
    return crm.unionByName(a).unionByName(b)


def record_label() -> Column:
    """The name of a record among those of all sources."""
    return F.concat_ws(":", "source", F.col("source_id").cast("string"))


def contact_keys(records: DataFrame, node: Column) -> DataFrame:
    """One row per non-null email or phone of each record: ``node``, ``kind`` and ``value``."""
    keys = F.array(
        F.struct(F.lit("email").alias("kind"), F.col("email_norm").alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.col("phone_norm").alias("value")),
    )
    return records.select(node.alias("node"), F.explode(keys).alias("k")).select("node", "k.*").where(F.col("value").isNotNull())


def _links_by_key(keyed: DataFrame) -> DataFrame:
    """Each ``node`` of a key tied to the smallest one. A key of one node ties nothing, and one shared by very
    many records gives a link for each, never their pairs."""
    least = keyed.groupBy("kind", "value").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return keyed.join(least, ["kind", "value"]).select("node", "low")


def resolve_customers(records: DataFrame, max_rounds: int = 50) -> DataFrame:
    """source, source_id, customer_unified_id: the smallest ``source:source_id`` label of
    the record's connected component under equal non-null email or phone."""
    # The records are normalized once (Python UDFs). Only linked ones take part in the rounds.
    records = records.select("source", "source_id", "email_norm", "phone_norm").transform(checkpointed)
    nodes = records.select("source", "source_id", record_label().alias("node"))
    links = _links_by_key(contact_keys(records, record_label()))
    labels = smallest_reachable(links, max_rounds)
    return nodes.join(labels, "node", "left").select("source", "source_id", F.coalesce("label", "node").alias("customer_unified_id"))


def add_records(stored: DataFrame, batch: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Link a batch of new records to stored customers and to each other.

    ``stored`` has contact keys and ``customer_unified_id`` of every record linked so far, ``batch`` the contact
    keys of new ones. Stored customers enter as wholes, and only those that share a key with the batch, directly or over
    other customers, so nothing else is linked anew. Returns ``source``, ``source_id``, ``email_norm``,
    ``phone_norm``, ``previous_unified_id`` and ``customer_unified_id``, equal to resolving all records at once.
    Records of the batch that are stored already keep their customer."""
    key = ["source", "source_id"]
    batch = checkpointed(batch.select(*key, "email_norm", "phone_norm").join(stored, key, "left_anti"))
    new = contact_keys(batch, record_label())
    met = contact_keys(stored, F.col("customer_unified_id")).join(new.select("kind", "value").distinct(), ["kind", "value"], "left_semi")
    # A customer is named after its smallest record, so the smallest name wins as it would among records.
    labels = checkpointed(smallest_reachable(_links_by_key(new.unionByName(met.distinct())), max_rounds))
    old = stored.select(*key, "email_norm", "phone_norm", F.col("customer_unified_id").alias("previous_unified_id"))
    rows = old.unionByName(batch.withColumn("previous_unified_id", F.lit(None).cast("string")))
    rows = rows.withColumn("node", F.coalesce("previous_unified_id", record_label()))
    return rows.join(labels, "node", "left").select(*old.columns, F.coalesce("label", "node").alias("customer_unified_id"))


def postal_norm(c: str) -> Column:
    """One to five digits, padded with zeros to five; all else is null."""
    c = F.trim(c)
    return F.when(c.rlike(r"\A[0-9]{1,5}\z"), F.lpad(c, 5, "0"))


def merge_candidates(links: DataFrame, contacts: DataFrame, crm_latest: DataFrame, shop_a: DataFrame) -> DataFrame:
    """Pairs of unified customers whose records share name and postal code, with the number of matching pairs
    of records: ``customer_a`` < ``customer_b`` and ``n_matches``.

    Records are counted per name, postal code and customer before customers meet, so a customer with very
    many equal records is one row. CRM records without a first or last name and those of shop B, which has
    no postal codes, don't match."""
    crm = crm_latest.where("first_name is not null and last_name is not null").select(
        F.lit("crm").alias("source"), F.col("crm_id").alias("source_id"), postal_norm("postal_code").alias("postal_norm"))
    places = crm.unionByName(shop_a.select(F.lit("shop_a").alias("source"), F.col("cust_no").alias("source_id"), postal_norm("zip").alias("postal_norm")))
    key = ["source", "source_id"]
    named = places.where("postal_norm is not null").join(contacts.where("name_norm is not null").select(*key, "name_norm"), key).join(links, key)
    counted = named.groupBy("name_norm", "postal_norm", "customer_unified_id").agg(F.count(F.lit(1)).alias("n")).transform(checkpointed)
    a = counted.select("name_norm", "postal_norm", F.col("customer_unified_id").alias("customer_a"), F.col("n").alias("n_a"))
    b = counted.select("name_norm", "postal_norm", F.col("customer_unified_id").alias("customer_b"), F.col("n").alias("n_b"))
    met = a.join(b, ["name_norm", "postal_norm"]).where("customer_a < customer_b")
    return met.groupBy("customer_a", "customer_b").agg(F.sum(F.col("n_a") * F.col("n_b")).alias("n_matches"))
