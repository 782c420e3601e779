"""End-to-end tests for the corpus CLI."""

from curbline.llm import __main__ as command
from tests.support import get_data_dir


def test_prints_query_result_or_writes_parquet(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(command, "build_session", lambda _name: spark)
    args = ["url_verdicts", "--data", get_data_dir("sf0.001")]
    command.main(args)
    assert "verdict" in capsys.readouterr().out
    command.main([*args, "--output", f"{tmp_path}/verdicts"])
    assert not spark.read.parquet(f"{tmp_path}/verdicts").isEmpty()
