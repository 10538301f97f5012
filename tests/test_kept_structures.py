"""Check that materialized tables can be refreshed from the CLI and queried together in SQL."""

from kerbflow import cli
from tests.support import DAY, records, collect_sorted_rows

QUERY = """
SELECT (SELECT total_waste_processed FROM current_plant_summary) AS processed,
       (SELECT min_steps FROM current_inference WHERE inferred_category = 'c' AND material = 'a')
           AS steps,
       (SELECT month_start FROM collection_by_month) AS month,
       (SELECT sum(weight) FROM colocated_disposal) AS joined
"""


def test_sql_reads_tables_refreshed_by_cli(inputs, warehouse, capsys):
    folder = inputs(
        processing_plant=[{}],
        waste_collection=[{"weight": 10}],
        disposal=records("disposal_id", (1,), (2,), (3,)),
        material_triple=records("s p o", ("a", "isA", "b"), ("a", "likes", "c")),
    )
    batch_dir = inputs(
        waste_collection=[{"weight": 25}],
        disposal=[{}],
        material_triple=[{"s": "b", "o": "c"}],
    )

    def run_cli(*args, input_dir=folder):
        return cli.main([*args, "--input", input_dir, "--output", warehouse.folder])

    assert (
        cli.main(["refresh-summary", "--label=early", "--output", warehouse.folder])
        == 1
    )
    assert "no summary to refresh" in capsys.readouterr().err
    change_args = (
        f"--collections={batch_dir}/waste_collection.parquet",
        f"--deleted-disposals={batch_dir}/disposal.parquet",
    )
    assert run_cli("refresh-summary", "--label=day1", *change_args) == 0
    assert (
        run_cli(
            "refresh-inferences",
            "--label=a",
            f"--added={batch_dir}/material_triple.parquet",
        )
        == 0
    )
    assert run_cli("delete", "collection_by_month", "--where=false") == 0
    assert run_cli("colocated_disposals") == 0
    assert run_cli("sql", QUERY, input_dir=warehouse.folder) == 0
    assert collect_sorted_rows(warehouse.table("query_result").read()) == [
        (50, 2, DAY.replace(day=1), 30)
    ]
