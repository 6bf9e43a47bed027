from __future__ import annotations

from tests.comparison import assert_rows
from tests.llm.corpus import documents, generate_text
from tillstar.llm.cli import main
from tillstar.llm.tables import PIECE_MODEL
from tillstar.llm.tokens.files import tokenizer_path


def test_commands_round_trip_via_parquet_without_overwriting(spark, tmp_path, capsys):
    def run_cli(command: str, source: str, target: str) -> int:
        path_args = [
            "--input",
            f"{tmp_path}/{source}",
            "--output",
            f"{tmp_path}/{target}",
        ]
        return main([command, *path_args, "--tokenizer", tokenizer_path(PIECE_MODEL)])

    rows = [(1, generate_text(20, 1)), (2, generate_text(30, 2))]
    documents(spark, rows).write.parquet(f"{tmp_path}/texts")
    assert run_cli("encode", "texts", "ids") == run_cli("decode", "ids", "again") == 0
    assert_rows(spark.read.parquet(f"{tmp_path}/again"), rows)
    assert (
        run_cli("decode", "ids", "texts") == 1
        and "already exists" in capsys.readouterr().err
    )
    assert run_cli("decode", "again", "other") == 1 and "ids" in capsys.readouterr().err
