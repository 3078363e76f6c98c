from spokewise.cli import BAD_INPUT
from spokewise.llm.__main__ import main
from spokewise.llm.token_files import TokenReader
from spokewise.llm.token_store import open_token_store
from tests.llm.corpora import corpus


def test_operator_writes_result_table_and_token_files(spark, tmp_path, capsys):
    argv = [
        "stored_token_ids",
        "--input",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(argv) == BAD_INPUT
    corpus(spark, [(7, "two words")]).write.parquet(str(tmp_path / "documents.parquet"))
    assert main(argv) == 0
    [row] = spark.read.parquet(capsys.readouterr().out.strip()).collect()
    reader = TokenReader(open_token_store(spark, tmp_path / "out" / "files").folder)
    assert row.n_tokens == len(reader[7]) == 3
