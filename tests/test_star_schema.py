from larder.layers.lakehouse import Lakehouse
from larder.plans.gold import gold_star_schema
from larder.plans.gold_sql import STAR_MEMBER_COUNTS_SQL
from larder.sources.scratch import materialize
from tests.support import (
    assert_same_table,
    product,
    run_sql,
    make_silver_df,
    collect_tuples,
)


def test_counts_match_sql_and_surrogate_keys_are_unique_and_stable(spark, data_dir):
    members_df = materialize(gold_star_schema(spark, data_dir))
    assert_same_table(
        members_df.drop("member_id", "old_member_id"),
        run_sql(data_dir, STAR_MEMBER_COUNTS_SQL),
    )
    id_rows = collect_tuples(members_df, "member_id", "old_member_id", "n_before")
    assert [member_id for member_id, *_ in id_rows] == list(range(1, len(id_rows) + 1))
    assert all(
        old_id == (member_id if n_before else None)
        for member_id, old_id, n_before in id_rows
    )


def test_reappearing_dimension_member_keeps_surrogate_key(spark, tmp_path):
    lakehouse = Lakehouse(spark, tmp_path)
    spark.sql("CREATE DATABASE IF NOT EXISTS mart")
    for brands in ("Mill, Zest,Mill", "Acme", " Zest ,,Acme"):
        lakehouse.silver.overwrite(
            make_silver_df(spark, product("1", brands=brands, countries_en="Zest"))
        )
        lakehouse.star.publish(lakehouse.silver.read())
    lakehouse.star.register("mart")
    reader_session = spark.newSession()
    from_clause = "mart.gold_products JOIN mart.gold_product_brand USING (code) JOIN mart.gold_brand USING (member_id)"
    assert collect_tuples(
        reader_session.sql(f"SELECT member_name, member_id FROM {from_clause}")
    ) == [("Acme", 4), ("Zest", 2)]
    assert collect_tuples(reader_session.table("mart.gold_brand"), "member_name") == [
        ("Acme",),
        ("Mill",),
        ("Zest",),
    ]
