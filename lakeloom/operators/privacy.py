"""Audience views with personal and commercial data hashed, masked or banded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.dates import utc_date
from lakeloom.functions.text import sha256_hex

# Upper bounds (exclusive) and labels of the amount bands shown to a wide audience.
AMOUNT_BANDS = ((50, "under_50"), (200, "50_to_200"), (1000, "200_to_1000"))
TOP_BAND = "1000_plus"


def masked_contacts(crm_latest: DataFrame, crm_contacts_norm: DataFrame, salt: str = "") -> DataFrame:
    """CRM contacts for analysts: salted email hash, last four phone digits, postal prefix."""
    n = crm_contacts_norm.select(F.col("source_id").alias("crm_id"), "email_norm", "phone_norm")
    j = crm_latest.join(n, "crm_id", "left")
    return j.select(
        "crm_id",
        F.when(F.col("email_norm").isNotNull(), sha256_hex(F.concat(F.lit(salt), F.col("email_norm")))).alias("email_hash"),
        F.when(F.col("phone_norm").isNotNull(), F.concat(F.lit("******"), F.substring("phone_norm", -4, 4))).alias("phone_masked"),
        F.substring("postal_code", 1, 2).alias("postal_prefix"),
        "city", "state", "segment", "age",
    )


def amount_band(c):
    out = None
    for bound, label in AMOUNT_BANDS:
        out = F.when(c < bound, label) if out is None else out.when(c < bound, label)
    return F.when(c.isNotNull(), out.otherwise(TOP_BAND))


def masked_transactions(consolidated: DataFrame) -> DataFrame:
    return consolidated.select(
        sha256_hex(F.concat_ws(":", "source", F.col("order_id").cast("string"))).alias("order_ref"),
        utc_date("ordered_at").alias("order_date"),
        "customer_unified_id", "product_unified_id", "channel", "status",
        amount_band(F.col("net_amount")).alias("amount_band"),
    )


def _text_columns(fields: list[T.StructField], path: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths of all text columns and of text fields in struct columns."""
    found = []
    for f in fields:
        if isinstance(f.dataType, T.StringType):
            found.append((*path, f.name))
        elif isinstance(f.dataType, T.StructType):
            found += _text_columns(f.dataType.fields, (*path, f.name))
    return found


def is_email(c: Column) -> Column:
    """One ``@`` with text before it, and behind it a text with a dot inside; no white space."""
    return c.rlike(r"\A[^\s\p{Z}@]+@[^\s\p{Z}@]+\.[^\s\p{Z}@]+\z")


def is_phone(c: Column, country_prefix: str = "52") -> Column:
    """Ten digits, or twelve with the country prefix, and nothing else but blanks and ``+-.()``."""
    digits = F.regexp_replace(c, "[^0-9]", "")
    return c.rlike(r"\A[0-9 +.()-]+\z") & ((F.length(digits) == 10) | (F.length(digits) == 12) & digits.startswith(country_prefix))


def is_card(c: Column) -> Column:
    """13 to 19 digits that pass the Luhn check, with blanks and hyphens between them."""
    digits = F.regexp_replace(c, "[ -]", "")
    return digits.rlike(r"\A[0-9]{13,19}\z") & F.call_function("luhn_check", digits)


def scan_personal_data(table: DataFrame, name: str) -> DataFrame:
    """How many values of each text column are, as a whole, an email, a phone number or a card number.

    One pass over the table; no value appears in the result. Blanks at the ends are ignored."""
    paths = _text_columns(table.schema.fields)
    kinds = {"n_emails": is_email, "n_phones": is_phone, "n_cards": is_card}
    texts = {i: F.col(".".join(f"`{part}`" for part in path)) for i, path in enumerate(paths)}
    found = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"n_values_{i}") for i, c in texts.items()],
                      *[F.count_if(test(F.trim(c))).alias(f"{kind}_{i}") for i, c in texts.items() for kind, test in kinds.items()])
    rows = [F.struct(F.lit(name).alias("table_name"), F.lit(".".join(path)).alias("column_name"), *[F.col(f"{n}_{i}").alias(n) for n in ("n_values", *kinds)])
            for i, path in enumerate(paths)]
    return found.select(F.inline(F.array(*rows)))
