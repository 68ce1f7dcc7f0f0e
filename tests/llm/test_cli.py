"""The command line writes an operator's real output. The conversation is made up for the test."""

from knockwatch.llm.cli import main
from tests.llm.support import write_corpus


def test_command_writes_parquet_output(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, conversations=[(1, 0, "user", "hi")])
    main(["formatted-chats", "--data", corpus_dir, "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").first().text == "<s>user[TEXT]hi</s>"
