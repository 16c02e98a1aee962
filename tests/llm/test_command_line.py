import pytest

from kerbline.llm import __main__ as command_line


def test_query_writes_result_and_files_and_rejects_existing_output_dir(
    spark, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    args = ["archived_pages", corpus, str(tmp_path / "out")]
    command_line.main(args)
    assert spark.read.parquet(f"{tmp_path}/out/result").count() == 250
    assert list(tmp_path.glob("out/files/*.warc.gz"))
    with pytest.raises(FileExistsError):
        command_line.main(args)
