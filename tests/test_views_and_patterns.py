"""The registered views answer SQL, and further name patterns leave out more accounts."""

from churnscope.plans import jobs
from churnscope.sources.tables import load_tables, register_views


def test_views_answer_sql(spark, data_dir):
    tables = load_tables(spark, f"{data_dir}/sf0.001")
    register_views({"plans": tables.plans, "subscriptions": tables.subscriptions})
    found = spark.sql("select plan_name, count(*) n from subscriptions join plans using (plan_id) group by plan_name").collect()
    expected = tables.subscriptions.join(tables.plans, "plan_id").groupBy("plan_name").count().collect()
    assert sorted(found) == sorted(expected) and found


def test_further_patterns_leave_out_more_accounts(spark, data_dir):
    location = f"{data_dir}/sf0.001"
    usual = jobs.clean_accounts_by_flag(spark, location)
    fewer = jobs.clean_accounts_by_flag(spark, location, patterns=["partner"])
    assert fewer.exceptAll(usual).isEmpty()
    assert usual.exceptAll(fewer).where("lower(company_name) not like '%partner%'").isEmpty()
    assert fewer.where("lower(company_name) like '%partner%'").isEmpty() and fewer.count() < usual.count()
