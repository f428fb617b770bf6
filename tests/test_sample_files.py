"""End-to-end test on the sample CSV files, from extraction through the warehouse build."""

from __future__ import annotations

import pyarrow.parquet as pq

from cardmart import schema as s
from cardmart.periods import REPORT_DAY, Period, start_of_day
from cardmart.plans import build, reports, staging
from cardmart.sources.warehouse import Warehouse
from tests import sample_files
from tests.support import assert_same_rows


def test_extract_load_and_build(spark, sample_dir, tmp_path):
    files = sample_files.build_feed_files(
        pq.read_table(f"{sample_dir}/csv_linhas.parquet")
    )
    for (feed, name), content in files.items():
        (tmp_path / feed).mkdir(exist_ok=True)
        (tmp_path / feed / name).write_bytes(content)
    paths = staging.FeedPaths(*[str(tmp_path / feed) for feed in s.FEEDS])
    records = sample_files.parse_feed_records(files, REPORT_DAY)

    for feed, extract in staging.extract_feeds(spark, paths).items():
        columns = s.FEEDS[feed].columns
        expected = [
            tuple(map(record.get, columns))
            for record in records
            if record["nom_feed"] == feed
        ]
        assert_same_rows(extract.rows.select(columns), expected)

    warehouse = Warehouse(spark, str(tmp_path / "dw"))
    staged_dir = sample_files.write_expected_staging_tables(records, tmp_path)
    date_kwargs = {
        "delivery": None,
        "as_of": REPORT_DAY,
        "calendar": Period.year(2025),
        "run_time": start_of_day(REPORT_DAY),
    }
    control_totals = build.build_warehouse(
        warehouse, paths, quarantine=True, **date_kwargs
    )
    assert_same_rows(control_totals, sample_files.compute_control_totals(staged_dir))
    sample_files.assert_staging_tables_match(
        reports.enrich_transactions(warehouse).toArrow(), staged_dir
    )
