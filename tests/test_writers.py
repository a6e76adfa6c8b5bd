"""Jobs that write their tables return the same rows as those that only compute them, and write all of them."""

import pytest

from marketlens.plans import bonds, ingest


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "stored, computed",
    [
        (bonds.split_bond_tickets, bonds.bond_trade_validation),
        (bonds.stored_bond_yield_report, bonds.bond_yield_report),
        (ingest.stored_valuation_files, ingest.ingest_valuation_files),
        (ingest.stored_index_daily, ingest.curate_index_daily),
    ],
)
def test_stored_rows_equal_computed_rows(spark, data_root, folder, stored, computed):
    found, expected = stored(spark, f"{data_root}/{folder}"), computed(spark, f"{data_root}/{folder}")
    assert found.dtypes == expected.dtypes
    assert _rows(found) == _rows(expected)


def test_bond_report_can_be_written_again(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    for _ in range(2):
        paths = bonds.write_bond_yield_report(spark, folder, str(tmp_path))
    columns = ["trade_id", "seq", "period_label", "kind", "amount"]
    assert _rows(spark.read.parquet(paths["ledger"]).select(columns)) == _rows(bonds.cashflow_ledger(spark, folder))
    flows = bonds.bond_cashflows(spark, folder)
    assert _rows(spark.read.parquet(paths["cashflows"]).select(flows.columns)) == _rows(flows)
    assert spark.read.parquet(paths["quarantine"]).count() == bonds.bond_trade_validation(spark, folder).where("status != 'valid'").count()


def test_quarantined_lines_are_written(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    for _ in range(2):
        paths = ingest.write_ingested(spark, folder, str(tmp_path))
    assert _rows(spark.read.parquet(paths["quarantine"])) == _rows(ingest.quarantined_lines(spark, folder))
