"""Source scans with declared schemas and the table writers."""

import os
import tempfile

from shelfwise.session import fit_tasks
from shelfwise.sources.tables import SCHEMAS, append, overwrite, read_csv, read_table


def test_csv_export_with_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="basket-csv-")
    path = os.path.join(folder, "orders.csv")
    # Made up for the test: three basket orders, one with no prior order.
    with open(path, "w") as f:
        f.write("order_id,user_id,eval_set,order_number,order_day_of_week,order_hour_of_day,days_since_prior_order\n")
        f.write("1,10,prior,1,2,8,\n2,10,train,2,3,9,7.0\n3,11,test,1,0,23,\n")
    df = read_csv(spark, path, SCHEMAS["basket_orders"])
    assert df.schema == SCHEMAS["basket_orders"]
    rows = {r.order_id: r for r in df.collect()}
    assert rows[1].days_since_prior_order is None and rows[2].days_since_prior_order == 7.0


def test_overwrite_keeps_one_copy_and_append_adds(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="writers-"), "t")
    df = spark.createDataFrame([(2, "b"), (1, "a")], "k int, v string")
    overwrite(df, path, sort_by=["k"])
    overwrite(df, path, sort_by=["k"])
    assert read_table(spark, path).count() == 2
    append(df, path)
    assert read_table(spark, path).count() == 4


def test_a_repeated_basket_load_leaves_one_copy(spark, data_root):
    from shelfwise.plans import bronze
    from shelfwise.plans.warehouse import Warehouse
    from shelfwise.session import new_work_dir

    lines = Warehouse(spark, f"{data_root}/sf0.001").bronze_basket_lines
    folder = new_work_dir(spark, "basket-lines-test")
    once = bronze.write_basket_lines(lines, folder).count()
    assert bronze.write_basket_lines(lines, folder).count() == once == lines.count()
    assert spark.read.parquet(f"{folder}/split_name=train").count() == lines.where("split_name = 'train'").count()


def test_large_tables_are_read_and_shuffled_in_more_tasks_not_larger_ones(spark):
    session = spark.newSession()
    keys = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    session.conf.set(keys[2], "1m")
    for size, want in ((0, "8"), (8 << 30, "1024"), (1 << 20, "1024")):
        fit_tasks(session, size)
        assert [session.conf.get(k) for k in keys] == [want, f"{8 << 20}b", "1m"]
    huge = spark.newSession()
    fit_tasks(huge, 1 << 40)
    assert huge.conf.get(keys[0]) == "20000"
