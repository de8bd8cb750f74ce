import pytest

from meterloom.llm.cli import JOBS, main
from tests.builders import collect_tuples
from tests.llm.corpus import write_corpus


def test_job_publishes_table_and_prints_output_path(spark, tmp_path, capsys):
    data_dir = write_corpus(tmp_path, documents=[{"doc_id": 1, "text": "two words"}])
    main(["count-tokens", "--data", data_dir, "--output", f"{tmp_path}/out"])
    assert collect_tuples(spark.read.parquet(capsys.readouterr().out.strip())) == [
        (1, 9, 2, False)
    ]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
