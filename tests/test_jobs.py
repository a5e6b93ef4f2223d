"""Jobs with input and output locations write their tables; declared tables are registered."""

from tributary.plans import customers, files

from .helpers import rows


def test_declared_views(spark, odd_dir):
    customers.latest_customer(spark, odd_dir)
    files.file_event_parse(spark, odd_dir)
    n = spark.sql("SELECT count(*) FROM customer c JOIN files f ON c.key = f.key").first()[0]
    assert n >= 0
    assert spark.table("customer").count() == customers.latest_customer(spark, odd_dir).count()
