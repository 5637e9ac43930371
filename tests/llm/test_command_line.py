import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import create_documents_df
from tillhouse.llm.__main__ import JOBS, main


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


@pytest.mark.parametrize(
    ("job", "made"),
    [("document_fingerprints", ["result"]), ("hash_shards", ["files", "result"])],
)
def test_job_writes_result_and_output_files(spark, corpus, tmp_path, job, made):
    main(
        [
            job,
            corpus(documents=create_documents_df(spark, [(7, "text")])),
            str(tmp_path),
        ],
        spark,
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == made
    assert pq.read_table(tmp_path / "result")["doc_id"].to_pylist() == [7]
