"""Tests for file I/O: record formats, quarantine tables, published outputs and the shared scratch directory.

All IDs and malformed lines are synthetic.
"""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tastemill.errors import (
    ConflictError,
    JobError,
    MissingInputError,
    OutputExistsError,
)
from tastemill.plans.encode import export_tuple_text
from tastemill.plans.ingest import (
    ingest_mapping,
    ingest_ratings,
    ingest_tracks,
    ingest_triplets,
)
from tastemill.sources.corpus import read_corpus, write_corpus
from tastemill.sources.landing import land_lines
from tastemill.sources.merged_table import UpsertTable, make_sum_combiner
from tastemill.sources.scratch import checkpoint, get_scratch_folder, stage
from tastemill.sources.store import VersionedStore, publish
from tastemill.sources.tables import SCHEMAS, load
from tastemill.sources.text_files import read_lines
from tests.comparing import collect_sorted_tuples
from tests.stopping import stopped_at


@pytest.mark.parametrize(
    ("ingest", "name", "good", "typed", "bad"),
    [
        (
            ingest_triplets,
            "triplets",
            ' "u\ts\t007\r',
            ('"u', "s", 7),
            {
                " ": "blank",
                "u,s,1": "field_count",
                "u\t\t1": "empty_id",
                "u\ts\t-1": "bad_count",
            },
        ),
        (
            ingest_tracks,
            "tracks",
            "t<SEP>s<SEP><SEP>Å 'b'<SEP>more",
            ("t", "s", "", "Å 'b'"),
            {"t<sep>s<sep>a<sep>b": "field_count", "t<SEP><SEP>a<SEP>b": "empty_id"},
        ),
        (
            ingest_ratings,
            "ratings",
            r"((4, u'u\ts\t3'), 05),",
            (4, 5, 3, 1),
            {
                "((4, 'u,s": "field_count",
                "((None, 'u,s,3'), 5)": "bad_index",
                "((4, 'u,s,3.0'), 5)": "bad_count",
            },
        ),
        (
            ingest_mapping,
            "mapping",
            "('s', 12)",
            ("s", 12, 1),
            {"('s'": "field_count", "('', 1)": "empty_id", "('s', -1)": "bad_index"},
        ),
    ],
)
def test_every_line_is_parsed_or_quarantined_with_reason(
    spark, tmp_path, ingest, name, good, typed, bad
):
    (tmp_path / "input.txt").write_bytes("\n".join([good, *bad]).encode())
    output = ingest(read_lines(spark, f"{tmp_path}/input.txt"), f"{tmp_path}/output")
    assert collect_sorted_tuples(output.read(name)) == [typed]
    assert collect_sorted_tuples(output.read("quarantine")) == sorted(
        ("input.txt", *line_and_status) for line_and_status in bad.items()
    )


def test_tuple_text_round_trip(spark, table, tmp_path):
    rows = [
        ("b", "X", 2),
        ("a", "Y", 999_999_999),
        ("b", "X", 2),
        ("a,b", "X", 1),
        ("a", "X", -1),
        (None, "X", 1),
    ]
    triplets_df = table(rows, "user_id string, song_id string, plays int").repartition(
        3
    )
    text_output = export_tuple_text(triplets_df, f"{tmp_path}/text", single_file=True)

    assert len(list(Path(text_output.path("triplets")).glob("part-*"))) == 1
    ratings_df = ingest_ratings(
        read_lines(spark, text_output.path("triplets")), f"{tmp_path}/ratings"
    ).read("ratings")
    mapping_df = ingest_mapping(
        read_lines(spark, text_output.path("mapping")), f"{tmp_path}/mapping"
    ).read("mapping")
    assert collect_sorted_tuples(ratings_df) == [(0, 1, 999_999_999, 1), (1, 0, 4, 1)]
    assert collect_sorted_tuples(mapping_df) == [("X", 0, 1), ("Y", 1, 1)]
    assert collect_sorted_tuples(text_output.read("quarantine"), "status") == [
        ("bad_count",),
        ("bad_id",),
        ("bad_id",),
    ]


def test_line_endings(spark, table, tmp_path):
    (tmp_path / "mixed.txt").write_bytes(b"a\r\nb\nc\r\n")
    assert collect_sorted_tuples(read_lines(spark, str(tmp_path)), "line") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    for records in ([("",), ("a\r",), ("b\rc",)], [("\n",), ("a\r\nb",)]):
        assert (
            collect_sorted_tuples(
                read_lines(spark, land_lines(table(records, "line string"))), "line"
            )
            == records
        )


def test_missing_input_error_includes_path(spark, tmp_path):
    path = f"{tmp_path}/absent"
    for read in (
        lambda: read_lines(spark, path),
        lambda: load(spark, path, "triplets"),
        VersionedStore(spark, path).latest,
    ):
        with pytest.raises(MissingInputError, match="absent"):
            read()


def test_output_is_replaced_atomically_and_only_in_overwrite_mode(spark, tmp_path):
    def publish_rows(num_rows, mode):
        with publish(spark, tmp_path, mode) as output:
            output.write("numbers", spark.range(num_rows))

    def count_published_rows():
        return VersionedStore(spark, tmp_path).latest().read("numbers").count()

    (tmp_path / "keep.txt").write_text("not the job's")
    with pytest.raises(OutputExistsError, match="other data"):
        publish_rows(1, "error")
    publish_rows(1, "overwrite")
    with pytest.raises(OutputExistsError):
        publish_rows(2, "error")
    with stopped_at("output"):
        publish_rows(3, "overwrite")
    assert count_published_rows() == 1
    publish_rows(4, "overwrite")
    assert count_published_rows() == 4 and (tmp_path / "keep.txt").exists()


def test_concurrent_writers_are_detected(spark, tmp_path):
    first_store = VersionedStore(spark, tmp_path)
    second_store = VersionedStore(spark, tmp_path)
    with first_store.commit("output"), second_store.commit("output"):
        pass
    with pytest.raises(ConflictError):
        VersionedStore(spark, tmp_path)


def test_upsert_table_merges_each_batch_once_and_compacts_parts(spark, table, tmp_path):
    def open_table():
        return UpsertTable(
            spark, tmp_path, "key int, n bigint", make_sum_combiner("key")
        )

    assert open_table().read().isEmpty()
    for batch_id in range(1, 7):
        for _ in range(2):
            open_table().merge(
                f"batch-{batch_id}",
                table(
                    [(0, batch_id), (batch_id, 1), (batch_id, 1)], "key int, n bigint"
                ),
            )
        assert collect_sorted_tuples(open_table().read()) == [
            (0, sum(range(batch_id + 1))),
            *((key, 2) for key in range(1, batch_id + 1)),
        ]
        assert (
            len({Path(file).parent for file in open_table().read().inputFiles()})
            == batch_id.bit_count()
        )


def test_read_corpus_prunes_partitions_by_category(spark, table, tmp_path):
    categories = ["a.b", "A.b", "B.b", "other", "../x", "", None, "long" * 100]
    posts = [
        (post_id, category, None, "") for post_id, category in enumerate(categories)
    ]
    output = write_corpus(table(posts, SCHEMAS["posts"]), tmp_path)
    assert collect_sorted_tuples(read_corpus(spark, tmp_path)) == posts

    for file in Path(output.path("posts")).glob("*=other/*.parquet"):
        file.write_text("damaged, to show that this folder is not read")
    assert collect_sorted_tuples(
        read_corpus(spark, tmp_path, ["A.b", "", "absent"])
    ) == [posts[1], posts[5]]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in file for file in stage(spark.range(3)).inputFiles())
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).rdd.toDebugString()
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_scratch_folder(cluster_session)
