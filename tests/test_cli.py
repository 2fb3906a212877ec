"""End-to-end CLI tests that chain commands as a user would."""

import csv
import json
from pathlib import Path

import pytest

from tastemill.cli import main
from tastemill.sources.store import VersionedStore
from tastemill.sources.story_files import write_pages
from tastemill.sources.tables import load
from tests.built_tables import build_all_rows, write_tables
from tests.comparing import collect_sorted_tuples


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Write the test tables, export some as raw job input files, and return the directory."""
    input_dir = tmp_path_factory.mktemp("inputs")
    rows = build_all_rows()
    (input_dir / "plays.tsv").write_bytes(
        "\n".join("{}\t{}\t{}".format(*row) for row in rows["triplets"]).encode()
    )
    (input_dir / "tracks.txt").write_bytes(
        "\n".join(line or "" for _, line in rows["track_lines"]).encode()
    )
    write_pages(
        load(spark, write_tables(spark, input_dir, **rows), "story_pages"),
        f"{input_dir}/pages",
    )
    return input_dir


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        assert main(command.split()) == 0
        return capsys.readouterr().out.strip()

    return run_command


@pytest.mark.parametrize(
    "command",
    [
        "",
        "cluster-posts in out extra",
        "cluster-posts in out --unknown",
        "cluster-posts in out --hash",
        "cluster-posts in out --lsa 0",
        "encode in out --mode append",
        "recommend model tracks mapping out --play 1:2",
        "query no_such_query tables",
    ],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 2


def test_failed_job_logs_reason(spark, tmp_path, caplog):
    assert (
        main(f"recommend {tmp_path} tracks mapping {tmp_path}/out --listener 1".split())
        == 1
    )
    assert "no saved model" in caplog.text


def test_end_to_end_from_raw_files_to_report(spark, run, inputs, tmp_path):
    assert "n_ge_10" in run(f"count {inputs}/plays.tsv")
    encoded_dir = run(f"encode {inputs}/plays.tsv {tmp_path}/encoded")
    assert main(f"encode {inputs}/plays.tsv {tmp_path}/encoded".split()) == 1
    assert main(f"encode {inputs}/plays.tsv {tmp_path}".split()) == 1
    assert run(f"current {tmp_path}/encoded") == encoded_dir
    assert (
        run(f"train {tmp_path}/encoded {tmp_path}/model --variant count").count("|true")
        == 1
    )
    report = VersionedStore(spark, f"{tmp_path}/model").latest().read_note("report")
    assert (
        report["n_ratings"]
        == report["n_training"] + report["n_validation"] + report["n_test"]
    )

    recommend_args = "--play 5:3:2 --play 5:3:4 --listener 6 --top 3"
    recs_dir = run(
        f"recommend {tmp_path}/model {inputs}/tracks.txt {encoded_dir} {tmp_path}/lists {recommend_args}"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{recs_dir}/lists").groupBy("user_idx").count()
    ) == [(5, 3), (6, 3)]
    lines = "".join(
        path.read_text() for path in sorted(Path(recs_dir, "report").glob("*.txt"))
    ).split("\n")
    assert lines[0] == "UserId 5' s play records: " and lines[1].endswith(
        '" is played 6 times'
    )
    assert lines[2] == "Songs recommended for userid 5:" and lines[3].startswith(" 1: ")
    assert lines[6:8] == [
        "UserId 6' s play records: ",
        "Songs recommended for userid 6:",
    ]

    text_dir = run(f"export-text {encoded_dir}/triplets {tmp_path}/text")
    run(f"warm-start {tmp_path}/model {encoded_dir} {tmp_path}/newer --rounds 1")
    all_recs_dir = run(
        f"recommend-all {tmp_path}/newer {text_dir}/triplets {tmp_path}/everyone --top 1"
    )
    assert spark.read.parquet(f"{all_recs_dir}/lists").count() == report["n_users"]
    assert "rmse_matched" in run(
        f"stream-model-error {tmp_path}/newer {inputs}/encoded_* {tmp_path}/errors"
    )
    assert "song_idx" in run(
        f"stream-lists {tmp_path}/newer {text_dir}/triplets {tmp_path}/current"
    )


def test_export_stories_writes_standard_csv_and_rerun_replaces_it(
    spark, run, inputs, tmp_path
):
    first_dir, second_dir = (
        run(f"export-stories {inputs}/pages {tmp_path}") for _ in range(2)
    )
    output = VersionedStore(spark, tmp_path).latest()
    assert first_dir != second_dir == output.folder

    stories = {}
    for path in Path(output.path("stories")).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == [
            "title",
            "url",
            "points",
            "num_comments",
            "author",
            "created_at",
            "objectID",
        ]
        stories |= {row[-1]: row for row in rows}
    assert stories["1"] == [
        ' a b  "c" \\ d\r\n\U0001f600 ',
        "",
        "-1",
        "",
        "\\N",
        "",
        "1",
    ]
    assert {
        status
        for (status,) in collect_sorted_tuples(output.read("quarantine"), "status")
    } == {"blank", "bad_json", "no_hits"}
    assert output.read("quarantined_hits").count() == 3


@pytest.mark.parametrize(
    "options",
    ["--lsa 3", "--hashing --no-idf --no-minibatch --n-features 64 --verbose"],
)
def test_clustering_reports_sizes_scores_and_terms(run, inputs, tmp_path, options):
    run(f"store-corpus {inputs}/posts.parquet {tmp_path}/corpus")
    filter_args = f"--stop-words {inputs}/stop_words.parquet --categories craft.lenses field.comets"
    output_dir = run(
        f"cluster-posts {tmp_path}/corpus {tmp_path}/clusters {filter_args} {options}"
    )
    report = json.loads(Path(output_dir, "report.json").read_bytes())
    assert (
        report["n_posts"],
        report["n_categories"],
        sorted(report["cluster_sizes"]),
    ) == (55, 2, [26, 29])
    assert [report["v_measure"], report["adjusted_rand"]] == pytest.approx(
        [1, 1]
    ) and report["silhouette"] > 0
    if "--lsa" in options:
        assert 0 < report["explained_variance_percent"] < 100
        assert {next(iter(terms))[:6] for terms in report["top_terms"]} == {
            "topic2",
            "topic3",
        }
    else:
        assert report["n_features"] == 64 and report["top_terms"] is None


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("validate {inputs}/plays.tsv {output}", "quarantine"),
        ("index-lines {inputs}/plays.tsv {output} --separator tab", "lines"),
        (
            "recommend-from-plays {inputs}/triplets.parquet {inputs}/tracks.txt {output} --rank 2 --rounds 1",
            "lists",
        ),
        ("compare-sentences {inputs}/sentence_pairs.parquet {output}", "similarities"),
        ("query song_titles {inputs} --output {output}", "result"),
    ],
)
def test_command_publishes_table(spark, run, inputs, tmp_path, command, table):
    output_dir = run(command.format(inputs=inputs, output=tmp_path))
    assert not spark.read.parquet(f"{output_dir}/{table}").isEmpty()


@pytest.mark.parametrize(
    ("commands", "column"),
    [
        ("extend-dictionaries {inputs}/triplets.parquet {output}", "first_delivery"),
        ("merge-totals {inputs}/triplets.parquet {output}", "last_delivery"),
        ("merge-stories {inputs}/pages {output}", "n_hits"),
        ("stream-line-counts {inputs}/triplet_* {output}", "n_rejected"),
        ("stream-likings {inputs}/triplets* {output}", "song_id"),
        ("stream-encode {inputs}/triplets* {output}", "song_idx"),
        ("stream-stories {inputs}/story_* {output}", "created_at"),
        ("stream-stories {inputs}/pages {output} --format json", "created_at"),
        ("stream-line-counts {inputs}/plays* {output} --format text", "n_rejected"),
        ("follow-pages {inputs}/pages {output}", "n_finished"),
        ("stream-story-days {inputs}/story_* {output}", "n_stories"),
        ("stream-terms {inputs}/posts* {output}", "idf"),
        ("stream-centres {inputs}/embeddings* {output} --clusters 2", "n_assigned"),
        (
            "fit-topics {inputs}/posts.parquet {output}; stream-topics {output} {inputs}/posts* {output}/o",
            "cluster",
        ),
        ("query split_sizes {inputs}", "n_validation"),
    ],
)
def test_command_prints_rows(run, inputs, tmp_path, commands, column):
    *_, stdout = (
        run(command)
        for command in commands.format(inputs=inputs, output=tmp_path).split(";")
    )
    _, header, _, first_row, *_ = stdout.splitlines()
    assert column in header and first_row.startswith("|")
