"""End-to-end tests for the batch job and CLI using files on disk."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

import linetally
from linetally import BatchArguments, Counters, Store, run_batch, stored_top_lists
from linetally.cli import main
from tests.support import model
from tests.support.frames import (
    collect_as_dict,
    create_df,
    get_executed_plan,
    sorted_rows,
    collect_store_tables,
)

SCRIPTS = {
    "a.txt": (
        "<SCENE>\t<1>\n\tThe harbor lamps went out, one by one.\n\n"
        "\tThe tide (slow and gray) came in;\n \t \n</SCENE>\n"
    ),
    "b.txt": (
        "  the tide (slow and gray) came in;  \n\t<not markup: indented>\n"
        "The tide (slow and gray) came in;\r\nwait...  what? no!\n...\nnaïve 😀 lamp-light\n"
    ),
    "empty.txt": "",
    "markup.txt": "<only>\n",
}
LINES = [line for body in SCRIPTS.values() for line in model.split_lines(body)]


@pytest.fixture
def scripts(tmp_path) -> str:
    scripts_dir = tmp_path / "scripts"
    scripts_dir.mkdir()
    for name, body in {
        **SCRIPTS,
        "notes.md": "the end",
        "_draft.txt": "unseen",
    }.items():
        (scripts_dir / name).write_bytes(body.encode())
    return str(scripts_dir)


@pytest.fixture
def store_path(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def store(spark, store_path) -> Store:
    return Store.at(spark, store_path)


@pytest.mark.parametrize("cache_level", ["NONE", "MEMORY_ONLY_SER", "DISK_ONLY"])
def test_tables_and_counters_at_any_cache_level(spark, scripts, store, cache_level):
    counters = run_batch(spark, BatchArguments(scripts, cache_level=cache_level), store)
    assert counters == Counters(files_processed=4, processed_lines=9, word_count=43)
    assert collect_store_tables(store) == model.build_store_tables(LINES)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_top_lists_break_ties_by_code_point(spark, scripts, store):
    run_batch(spark, BatchArguments(scripts), store)
    assert sorted_rows(stored_top_lists(store, 3)) == [
        ("common_words", 1, "", 5),
        ("common_words", 2, "the", 4),
        ("common_words", 3, "and", 3),
        ("longest_phrases", 1, "The harbor lamps went out, one by one.", 38),
        ("longest_phrases", 2, "The tide (slow and gray) came in;", 33),
        ("longest_phrases", 3, "the tide (slow and gray) came in;", 33),
        ("longest_words", 1, "lamp-light", 10),
        ("longest_words", 2, "indented>", 9),
        ("longest_words", 3, "harbor", 6),
    ]


@pytest.mark.parametrize("stored_size, is_narrowed", [(3, True), (99, False)])
def test_longest_phrases_after_multiple_upserts(spark, store, stored_size, is_narrowed):
    rows = [("longest", 7), ("long", 4), ("unmeasured", None)]
    for size in (stored_size, 3):
        store.phrase_sizes.upsert(
            create_df(spark, [*rows, ("cut", size)], store.phrase_sizes.schema)
        )
    top_lists_df = stored_top_lists(store, 2)
    assert ("In(phrase" in get_executed_plan(top_lists_df)) == is_narrowed
    assert collect_as_dict(top_lists_df.select("place", "item")) == {
        1: "longest",
        2: "long",
    }


def test_subsequent_run_upserts_word_counts(spark, scripts, store):
    run_batch(spark, BatchArguments(scripts), store)
    assert run_batch(spark, BatchArguments(f"{scripts}/*.md"), store) == Counters(
        1, 1, 2
    )
    assert collect_as_dict(store.word_counts.read()) == {
        **model.count_words(LINES),
        "the": 1,
        "end": 1,
    }


def test_no_matching_files_produces_empty_results(spark, scripts, store):
    assert run_batch(spark, BatchArguments(scripts, "*.csv"), store) == Counters(
        0, 0, 0
    )
    assert collect_store_tables(store) == ({}, {}, {})


@pytest.mark.parametrize(
    "mistake",
    [
        {"files_path": ""},
        {"files_path": None},
        {"top_size": 0},
        {"cache_level": "FAST"},
    ],
    ids=str,
)
def test_rejects_invalid_arguments(mistake):
    with pytest.raises(ValueError):
        BatchArguments(**{"files_path": "scripts", **mistake})


def test_cli_batch_compact_top_and_sql_commands(spark, scripts, store_path, capsys):
    assert (
        main(
            ["batch", "--files-path", scripts, "--store", store_path, "--top-size", "1"]
        )
        == 0
    )
    assert capsys.readouterr().out.splitlines() == [
        "common_words\t1\t5\t",
        "longest_phrases\t1\t38\tThe harbor lamps went out, one by one.",
        "longest_words\t1\t10\tlamp-light",
        "stats\t\t4\tfiles_processed",
        "stats\t\t9\tprocessed_lines",
        "stats\t\t43\tword_count",
    ]
    assert main(["compact", "--store", store_path]) == 0
    assert main(["top", "--store", store_path]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 15
    statement = (
        "SELECT Word FROM WordSize JOIN WordCount USING (Word) WHERE Size = 10 * Count"
    )
    assert main(["sql", "--store", store_path, statement]) == 0
    assert "lamp-light" in capsys.readouterr().out


def test_cli_sql_output_is_not_truncated(spark, store, store_path, tmp_path, capsys):
    store.word_counts.upsert(
        spark.range(50).selectExpr("concat('w', id) AS word", "id AS count")
    )
    command = ["sql", "--store", store_path, "SELECT * FROM WordCount ORDER BY count"]
    assert main(command) == 0
    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines == ["word\tcount", *(f"w{n}\t{n}" for n in range(50))]
    assert main([*command, "--output", str(tmp_path / "answer")]) == 0
    assert spark.read.parquet(str(tmp_path / "answer")).count() == 50


def test_cli_publish_and_stream_commands(scripts, store, store_path, tmp_path):
    broker_args = ["--topic-folder", str(tmp_path / "topics")]
    for _ in range(2):
        assert main(["publish", "--files-path", f"{scripts}/*.txt", *broker_args]) == 0
        assert (
            main(["stream", "--store", store_path, "--until-caught-up", *broker_args])
            == 0
        )
    assert collect_store_tables(store) == model.build_store_tables(LINES)


def test_cli_publish_writes_all_lines_to_kafka_sink(spark, scripts, monkeypatch):
    save_calls = []

    def fake_save(writer, **options):
        save_calls.append(
            (sorted(row.value.decode() for row in writer._df.collect()), options)
        )

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    assert (
        main(["publish", "--files-path", f"{scripts}/*.txt", "--kafka", "broker:9092"])
        == 0
    )
    kafka_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "word-count-topic",
    }
    assert save_calls == [
        (sorted(LINES), {"format": "kafka", "mode": "append", **kafka_options})
    ]


def test_cli_saves_builtin_query_result(spark, untidy_tables, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "top_common_words",
                "--data-dir",
                untidy_tables,
                "--output",
                output,
            ]
        )
        == 0
    )
    assert sorted_rows(spark.read.parquet(output))[0] == (1, "the", 2**31 - 2)


def test_failed_run_exits_with_status_1_and_writes_nothing(spark, tmp_path, store_path):
    assert (
        main(["batch", "--files-path", f"{tmp_path}/none/*.txt", "--store", store_path])
        == 1
    )
    assert main(["top", "--store", store_path]) == 1
    assert not Path(store_path).exists()


def test_invalid_arguments_exit_with_status_2():
    command = ["batch", "--files-path", "a", "--store", "b", "--cache-level", "FAST"]
    result = subprocess.run(
        [sys.executable, "-m", "linetally", *command],
        cwd=Path(linetally.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=60,
    )
    assert result.returncode == 2
    assert "unknown cache level" in result.stderr
