from starmetrics.session import scale_conf, shared_dir


def test_scale_conf_sizes_partitions_from_input_bytes():
    conf = scale_conf(100 * 1024**4)  # 100 TiB
    partitions, size = (int(conf[k]) for k in ("spark.sql.shuffle.partitions",
                                               "spark.sql.adaptive.advisoryPartitionSizeInBytes"))
    assert partitions < 100_000 and 1024**3 < size < 2 * 1024**3
    assert partitions * size >= 100 * 1024**4
    assert scale_conf(1)["spark.sql.shuffle.partitions"] == "8"
    assert scale_conf(1024**4)["spark.sql.shuffle.partitions"] == "8192"


def test_shared_dir_reads_the_session_setting(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_command_line_lists_every_job():
    from starmetrics.__main__ import job_names

    names = job_names()
    assert {"warehouse_build", "regional_revenue", "by_clerk_name", "fact_stream_load"} <= set(names)
    assert "warehouse_for" not in names and "sources" not in names


def test_command_line_runs_a_job(spark, capsys, tmp_root):
    from starmetrics.__main__ import main
    from tests.conftest import data_root

    main(["regional_revenue", f"{data_root()}/sf0.001", "--show", "3"])
    shown = capsys.readouterr().out
    assert "customer_region" in shown and "1997" in shown
    out = f"{tmp_root}/cli-output"
    main(["warehouse_row_counts", f"{data_root()}/sf0.001", "--output", out])
    assert spark.read.parquet(out).count() == 6


def test_command_line_builds_in_a_named_place_and_answers_questions(spark, capsys, tmp_root):
    from starmetrics.__main__ import main
    from starmetrics.plans.warehouse import attach_warehouse
    from tests.builders import small_sources, write_sources

    folder, place = write_sources(spark, small_sources()), f"{tmp_root}/named"
    main(["warehouse_build", folder, "--warehouse", f"named_sales={place}", "--calendar", "1990-01-01", "1999-12-31"])
    assert "fact_order_line" in capsys.readouterr().out
    later = attach_warehouse(spark.newSession(), "named_sales", place)
    assert later.table("dim_date").count() == 3652
    assert spark.table("named_sales.fact_order_line").count() == later.table("fact_order_line").count() > 0
    out = f"{tmp_root}/question"
    main(["metric_query", folder, "--warehouse", f"named_sales={place}", "--dimensions", "Ship Year", "--measures", "line item count",
          "--where", "`Ship Year` = 1998", "--order-by", "ship_year", "--limit", "3", "--output", out])
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [(1998, 1)]
