"""Tests that results too large to broadcast are joined back without shuffling the text column."""

import re

import pytest

from tallyport.llm import queries
from tallyport.runtime import session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.mark.parametrize(
    "report", [queries.document_licenses, queries.benchmark_overlap]
)
def test_reports_do_not_shuffle_text_column(spark, data_folder, capsys, report):
    tables_dir = str(data_folder / "sf0.001")
    expected = sorted(report(spark, tables_dir).collect())
    with session_settings(spark, NO_BROADCAST_CONF):
        result_df = report(spark, tables_dir)
        result_df.explain("formatted")
        assert sorted(result_df.collect()) == expected
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert len(exchange_inputs) == 2
    assert not any(re.search(r"\btext#", columns) for columns in exchange_inputs)
