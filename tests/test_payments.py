import pytest

from lakeloom.operators import payments as P
from lakeloom.plans import payments as PP
from tests.comparison import diff, duckdb_rows, spark_rows
from tests.conftest import TABLES

ORACLE_PAIRS = [
    (PP.daily_totals_query, PP.DAILY_TOTALS_SQL),
    (PP.distinct_ids_by_status_query, PP.DISTINCT_IDS_BY_STATUS_SQL),
    (PP.preview_query, PP.PAYMENTS_PREVIEW_SQL),
    (PP.monthly_rollup_query, PP.MERCHANT_MONTHLY_ROLLUP_SQL),
    (PP.settlement_delay_query, PP.PAYMENT_SETTLEMENT_DELAY_SQL),
    (PP.duplicate_ids_query, PP.DUPLICATE_PAYMENT_IDS_SQL),
    (PP.profile_nulls_query, PP.PAYMENTS_PROFILE_NULLS_SQL),
    (PP.profile_columns_query, PP.PAYMENTS_PROFILE_COLUMNS_SQL),
    (PP.profile_numeric_query, PP.PAYMENTS_PROFILE_NUMERIC_SQL),
    (PP.rejects_query, PP.PAYMENTS_REJECTS_SQL),
    (PP.conform_types_query, PP.PAYMENTS_CONFORM_TYPES_SQL),
    (PP.totals_merge_query, PP.DAILY_TOTALS_SQL),
    (PP.totals_json_read_query, PP.DAILY_TOTALS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", ORACLE_PAIRS, ids=[f.__name__ for f, _ in ORACLE_PAIRS])
def test_matches_duckdb(spark, data_root, folder_name, fn, sql):
    folder = f"{data_root}/{folder_name}"
    a, b = spark_rows(fn(spark, folder)), duckdb_rows(sql, folder, TABLES)
    assert a == b, diff(a, b)


def rows(spark, data):
    return spark.createDataFrame(data, "id string, name string, company_id string, amount string, status string, "
                                       "created_at string, paid_at string, source_object string, line_number long")


def test_missing_tokens_and_numbers(spark):
    df = rows(spark, [
        ("a", "NA", "c", "12,50", "0xFFFF", "2025-1-5", None, "o", 1),
        ("b", " ", "c", "-3.5", " ", "2025-02-30", "", "o", 2),
        ("c", "m", "c", "1e400", "  ", "20250314", "x", "o", 3),
        ("d", "m", "c", "<NA>", "0xffff", "2025-01-05 10:00:00", None, "o", 4),
        ("e", "m", "c", "+.5e1", None, "2025-001-01", None, "o", 5),
    ])
    kept, rejects = P.split_rejects(df)
    assert sorted(r.line_number for r in rejects.collect()) == [1, 3]
    d = {r.line_number: r for r in P.clean_detail(kept, keep_lineage=True).collect()}
    assert d[2].name == " " and d[2].amount == -3.5 and d[2].status == "desconocido" and d[2].created_at is None
    assert d[4].name == "m" and d[4].amount == 0.0 and d[4].status == "0xffff" and d[4].created_at is None
    assert d[5].amount == 5.0 and d[5].status == "desconocido" and d[5].created_at is None
    parsed = P.parse_payment_dates(df).collect()
    assert str(parsed[0].created_at) == "2025-01-05 00:00:00"


def test_status_is_idempotent(spark):
    df = rows(spark, [("a", "m", "c", "1", s, "2025-01-01", None, "o", i) for i, s in enumerate(["", " ", "0xFFFF", None, "PAID", "Paid "])])
    once = df.withColumn("status", P.normalize_status())
    twice = once.withColumn("status", P.normalize_status())
    assert [r.status for r in once.collect()] == [r.status for r in twice.collect()]
    assert [r.status for r in once.collect()] == ["desconocido"] * 4 + ["PAID", "Paid "]


def test_fill_before_average(spark):
    df = rows(spark, [("a", "m", "c", "10", "paid", "2025-01-01", None, "o", 1),
                      ("b", "m", "c", None, "paid", "2025-01-01", None, "o", 2),
                      (None, "m", "c", "20", "paid", "2025-01-01", None, "o", 3),
                      ("z", None, "c", "99", "paid", "2025-01-01", None, "o", 4)])
    kept, _ = P.split_rejects(df)
    (r,) = P.daily_totals(P.clean_detail(kept)).collect()
    assert (r.total_amount, r.conteo_transacciones, r.promedio) == (30.0, 2, 10.0)


def test_exact_quartiles(spark):
    df = rows(spark, [("a", "m", "c", str(v), "paid", "2025-01-01", None, "o", v) for v in (4, 1, 3, 2)])
    stats = {r.statistic: r.amount for r in P.profile_numeric(df).collect()}
    assert (stats["25%"], stats["50%"], stats["75%"]) == (1.75, 2.5, 3.25)
    assert stats["count"] == 4 and stats["min"] == 1 and stats["max"] == 4


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = PP.raw_payments(spark, sf001)
    a = spark_rows(P.daily_totals(P.clean_detail(P.split_rejects(raw)[0])))
    b = spark_rows(P.daily_totals(P.clean_detail(P.split_rejects(raw.repartition(13, "id"))[0])))
    assert a == b


def test_kept_plus_rejected_is_input(spark, odd):
    raw = PP.raw_payments(spark, odd)
    kept, rejects = P.split_rejects(raw)
    assert kept.count() + rejects.count() == raw.count()


def test_json_export_keeps_nulls(spark):
    from lakeloom.operators.exports import json_records
    df = spark.createDataFrame([("a", None, 1.123456789012345, 3)], "name string, created_at timestamp_ntz, x double, n long")
    import json
    (r,) = json_records(df).collect()
    parsed = json.loads(r.json)
    assert list(parsed) == ["name", "created_at", "x", "n"]
    assert parsed == {"name": "a", "created_at": None, "x": 1.123456789, "n": 3}
