from itertools import count

import pytest
from pyspark.errors import AnalysisException

from aquagrade.llm.cli import main
from aquagrade.runtime import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.building import make_documents_df, apply_random_edits, prose


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes a DataFrame to Parquet, chains CLI commands on it and reads the final output."""
    paths = (f"{tmp_path}/{i}" for i in count())

    def run_commands(df, *commands):
        input_path = next(paths)
        df.write.parquet(input_path)
        for (name, *options), output_path in zip(map(str.split, commands), paths):
            main([name, input_path, output_path, *options])
            input_path = output_path
        return spark.read.parquet(input_path)

    return run_commands


def test_commands_chain_from_html_extraction_to_decoding(spark, run):
    first, second, third = (" ".join(prose(seed, 200).split()) for seed in range(3))
    # Synthetic pages, including an exact duplicate, a near duplicate, a too-short page and a zero-weight source.
    texts = [
        ("a", first),
        ("a", second),
        ("a", first),
        ("a", apply_random_edits(first, 1, 1)),
        ("a", "Too short."),
        ("b", third),
    ]
    pages = [
        (page_id, f"https://{host}.example/", f"<p>{text}</p>")
        for page_id, (host, text) in enumerate(texts)
    ]
    steps = [
        "extract",
        "rules",
        "exact",
        "near --percent 85",
        "mix --weights a.example=1 --max-copies 1",
    ]
    result_df = run(
        create_small_dataframe(spark, pages, "page_id long, url string, html string"),
        *steps,
        "encode",
        "decode",
    )
    assert_same_rows(result_df, [(0, first), (1, second)])


def test_removes_duplicate_lines_and_masks_pii(spark, run):
    # The email address is synthetic.
    docs_df = make_documents_df(
        spark, ["a shared line", "a shared line\nsomeone@mail.example"]
    )
    result_df = run(docs_df, "lines --min-block-chars 5", "sanitise")
    assert_same_rows(
        result_df.select("doc_id", "text"), [(0, "a shared line"), (1, "[EMAIL]")]
    )


def test_classify_drops_documents_labelled_low_quality(spark, run, small_dir):
    labels_path = f"{small_dir}/labels.parquet"
    filtered_df = run(
        spark.read.parquet(f"{small_dir}/documents.parquet"),
        f"classify --labels {labels_path}",
    )
    assert_same_rows(
        filtered_df.join(spark.read.parquet(labels_path), "doc_id")
        .select("quality")
        .distinct(),
        [(1,)],
    )


def test_chat_formats_plain_turns(spark, run):
    # The conversation turn is synthetic.
    turns_df = create_small_dataframe(
        spark,
        [(1, 0, "user", "Hi")],
        "conv_id long, turn int, role string, text string",
    )
    assert (
        run(turns_df, "chat").first().formatted == "<turn><role>user</role>Hi</turn>\n"
    )


def test_does_not_overwrite_existing_table(spark, tmp_path):
    table_path = f"{tmp_path}/docs"
    make_documents_df(spark, ["same", "same"]).write.parquet(table_path)
    with pytest.raises(AnalysisException, match="already exists"):
        main(["exact", table_path, table_path])
    assert spark.read.parquet(table_path).count() == 2
