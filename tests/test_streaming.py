"""Tests for the streaming jobs. For each input batch, a new job instance resumes from the checkpoint."""

import pytest
from pyspark.sql import functions as F

from aquagrade.functions.classes import PREDICTION_COLUMNS
from aquagrade.operators.labelling import labelled_inputs
from aquagrade.operators.metrics import scores
from aquagrade.operators.shares import compute_class_shares
from aquagrade.queries import scoring, storage
from aquagrade.queries.inputs import read_raw_samples, load_saved_tree
from aquagrade.sources.tables import read_table
from aquagrade.sources.text_files import stream_text_files
from aquagrade.streaming.deliveries import CsvIngestion
from aquagrade.streaming.job import read_parquet_stream
from aquagrade.streaming.readings import DailyPredictions, ReadingScoring
from aquagrade.streaming.samples import (
    RevisionMerging,
    SampleLabelling,
    YearlyClassShares,
)
from aquagrade.streaming.scores import RunningScores
from tests.awkward import START_TIME
from tests.building import HEADER, make_df
from tests.comparing import assert_same_rows


def delete_last_commit(job_dir):
    """Force a replay of the last micro-batch by simulating a crash between the sink write and the checkpoint commit."""
    commit_file = max(
        (job_dir / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    commit_file.unlink()
    commit_file.with_name(f".{commit_file.name}.crc").unlink()


@pytest.fixture
def feed(spark, tmp_path):
    def run_batches(job_cls, table_name, batches, *job_args):
        job_dir = tmp_path / "job"
        landing_dir = str(tmp_path / "landing")
        for batch_index, batch_df in enumerate(batches):
            if batch_index:
                delete_last_commit(job_dir)
            batch_df.write.mode("append").parquet(landing_dir)
            job = job_cls(spark, str(job_dir), *job_args)
            job.catch_up(read_parquet_stream(spark, landing_dir, table_name))
        return job.result()

    return run_batches


@pytest.fixture(scope="module")
def tree(spark, awkward_dir):
    return load_saved_tree(spark, awkward_dir, "Decision Tree")


def split_in_half(df):
    return df.randomSplit([1.0, 1.0], seed=1)


def test_samples_are_labelled_and_written_exactly_once(spark, awkward_dir, feed):
    samples = read_raw_samples(spark, awkward_dir)
    actual = feed(SampleLabelling, "water_samples", split_in_half(samples))
    expected = labelled_inputs(samples)
    assert_same_rows(actual.select(expected.columns), expected)
    assert actual.agg(F.min("received_date")).first()[0] == START_TIME.date()


def test_class_shares_include_late_samples(spark, awkward_dir, feed):
    samples = read_raw_samples(spark, awkward_dir)
    expected = compute_class_shares(
        labelled_inputs(samples, ["sample_year"]), ["water_body", "sample_year"]
    )
    batches = [samples.filter("sample_id >= 0"), samples.filter("sample_id < 0")]
    assert_same_rows(feed(YearlyClassShares, "water_samples", batches), expected)


def test_scoring_deduplicates_readings_across_restarts(spark, awkward_dir, feed, tree):
    readings = read_table(spark, awkward_dir, "field_readings")
    actual = feed(
        ReadingScoring,
        "field_readings",
        [readings.filter("reading_id < 30"), readings],
        tree,
    )
    expected = scoring.prediction_table(spark, awkward_dir).filter(
        "model_name = 'Decision Tree'"
    )
    assert_same_rows(
        actual.select("reading_id", *PREDICTION_COLUMNS),
        expected.select("reading_id", *PREDICTION_COLUMNS),
    )


def test_future_event_time_does_not_drop_other_readings(spark, feed, tree):
    future_time = START_TIME.replace(year=2090)
    batches = [
        make_df(
            spark,
            ({"reading_id": reading_id, "measured_at": ts} for reading_id, ts in batch),
            "field_readings",
        )
        for batch in [
            [(1, future_time), (2, START_TIME), (3, None)],
            [(2, START_TIME), (4, START_TIME), (5, None)],
        ]
    ]
    daily_counts_df = feed(DailyPredictions, "field_readings", batches, tree).select(
        "measured_date", "n"
    )
    assert_same_rows(
        daily_counts_df, [(future_time.date(), 1), (START_TIME.date(), 2), (None, 2)]
    )


def test_running_scores_aggregate_all_batches(spark, awkward_dir, feed):
    log_df = read_table(spark, awkward_dir, "prediction_log")
    actual = feed(RunningScores, "prediction_log", split_in_half(log_df))
    assert_same_rows(actual, scores(log_df, RunningScores.key).select(actual.columns))


def test_out_of_order_revision_does_not_overwrite_newer_revision(
    spark, awkward_dir, feed, tmp_path
):
    RevisionMerging(spark, str(tmp_path / "job")).store.load(
        read_raw_samples(spark, awkward_dir)
    )
    revisions = read_table(spark, awkward_dir, "sample_revisions")
    is_oldest = F.col("revised_at") == START_TIME
    changes = feed(
        RevisionMerging,
        "sample_revisions",
        [revisions.filter(~is_oldest), revisions.filter(is_oldest)],
    )
    expected = storage.cleaned_table_upsert(spark, awkward_dir).filter(
        "revision_id IS NOT NULL"
    )
    assert_same_rows(changes.drop("outcome"), expected.select(changes.columns[:-1]))
    assert {row.outcome for row in changes.collect()} == {"inserted", "changed", "same"}


def test_csv_files_are_ingested_exactly_once_with_per_file_headers(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job_dir = tmp_path / "job"
    landing_dir.mkdir()
    # These files, including their malformed records, are synthetic test data.
    (landing_dir / "a.csv").write_text(f'{HEADER}\n7,8,7,1,10\n7,8,7,1,10\n7,"8\n')
    (landing_dir / "header only.csv").write_text(HEADER)
    CsvIngestion(spark, str(job_dir)).catch_up(
        stream_text_files(spark, str(landing_dir))
    )
    delete_last_commit(job_dir)
    (landing_dir / "b.csv").write_text(
        f'Year,{HEADER}\r\n2024,7,8,7,1,500,"A\n2024,7,8,7,1,10\nB"\r\n'
    )
    job = CsvIngestion(spark, str(job_dir))
    job.catch_up(stream_text_files(spark, str(landing_dir)))
    assert_same_rows(
        job.result().drop("file_id"),
        [(2, 1, 2, 0, 0), (0, 0, 0, 0, 0), (1, 0, 0, 1, 0)],
    )
    assert_same_rows(job.quarantine().select("line_no", "reason"), [(4, "bad_quoting")])
