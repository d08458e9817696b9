"""Test that CLI commands can be chained and that their options are applied. All test data is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from atrium.llm import cli, queries
from atrium.llm.tokens.pretokens import get_tokenizer_path
from atrium.llm.tokens.store import read_token_store
from tests.llm.corpora import sort_rows, generate_text


@pytest.fixture
def write(tmp_path):
    def write_parquet(name, **columns):
        pq.write_table(pa.table(columns), tmp_path / name)
        return str(tmp_path / name)

    return write_parquet


def test_chained_commands_convert_pages_to_token_ids(spark, tmp_path, write):
    item = " ".join(generate_text(1, 20).split())
    articles = ["one two three four", "five one two three", item]
    html = [f"<nav>menu</nav><p>{article}</p>" for article in articles]
    path = write("pages", page_id=[1, 2, 3], url=["https://a.example/"] * 3, html=html)
    benchmark_path = write("benchmark", item_id=[0], text=[item])
    steps = [
        ["extract"],
        ["decontaminate", f"--benchmark={benchmark_path}"],
        ["cut-repeats", "--min-words=3"],
    ]
    for command, *options in steps:
        cli.main([command, path, f"{tmp_path}/{command}", *options])
        path = f"{tmp_path}/{command}"

    tokenizer_path = get_tokenizer_path(queries.TOKENIZER_FILE)
    first_ids, second_ids = (
        Tokenizer.from_file(str(tokenizer_path)).encode(text).ids
        for text in ("one two three four", "five ")
    )
    cli.main(
        [
            "encode",
            path,
            f"{tmp_path}/ids",
            f"--ranks={tokenizer_path.with_suffix('.tiktoken')}",
        ]
    )
    assert sort_rows(spark.read.parquet(f"{tmp_path}/ids")) == [
        (1, first_ids),
        (2, second_ids),
    ]
    cli.main(
        [
            "store",
            path,
            f"{tmp_path}/store",
            f"--tokenizer={tokenizer_path}",
            "--end-id=7",
        ]
    )
    stored_df = read_token_store(spark, f"{tmp_path}/store").select("doc_id", "ids")
    assert sort_rows(stored_df) == [(1, [*first_ids, 7]), (2, [*second_ids, 7])]


def test_format_chats_renders_log_and_does_not_overwrite_output(spark, tmp_path, write):
    key_columns = dict.fromkeys(("conv_id", "turn", "message_id"), [0, 0])
    log_path = write(
        "log",
        **key_columns,
        seq=[0, 1],
        kind=["open", "delta"],
        role=["bot", None],
        text=["h", "i"],
    )
    command = ["format-chats", log_path, f"{tmp_path}/chats", "--trained-role=bot"]
    cli.main(command)
    (row,) = spark.read.parquet(f"{tmp_path}/chats").collect()
    assert [row.text[start:end] for start, end in row.loss_spans] == ["hi"]
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(command)
