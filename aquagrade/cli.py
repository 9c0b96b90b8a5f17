"""Grade water samples, train and explain a model of their quality, and explore the data."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aquagrade.models.base import Learner
from aquagrade.models.experiment import Design
from aquagrade.models.fitting import fit_model
from aquagrade.models.growing import BALANCED, UNWEIGHTED, TreeLearner
from aquagrade.models.importance import Pruning
from aquagrade.operators.cleaning import FeatureColumns, deduplicate_readings
from aquagrade.operators.labelling import labelled_inputs
from aquagrade.operators.metrics import METRICS, SCORERS
from aquagrade.plans.exploration import summarise_figures, run_exploration
from aquagrade.plans.ingest import ingest_records, clean_delivery, read_quarantine
from aquagrade.plans.modelling import (
    LEARNERS,
    LINEAR_NAME,
    TREE_NAME,
    ModellingSettings,
    folder_name,
    run_modelling,
    score_sheet,
)
from aquagrade.plans.study import run_study
from aquagrade.runtime import SESSION_SETTINGS
from aquagrade.sources.deliveries import LINE_KEY, Delivery
from aquagrade.sources.saved_models import load_models, save_models
from aquagrade.sources.tables import materialize_parquet
from aquagrade.sources.text_files import number_lines, read_text_files
from aquagrade.sources.versions import VersionedFolder
from aquagrade.water import (
    CATEGORIES,
    DESCRIPTIVE_COLUMNS,
    MEASURED_COLUMNS,
    MEASUREMENTS,
    STUDY_COLUMNS,
)

MODEL_NAMES = {"tree": TREE_NAME, "linear": LINEAR_NAME}
# Row limit for console output. Long tables are still written in full.
MAX_DISPLAY_ROWS = 60


def _read_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return number_lines(read_text_files(spark, args.csv))


def _read_records(
    spark: SparkSession,
    args: argparse.Namespace,
    columns: Sequence[str] = STUDY_COLUMNS,
) -> DataFrame:
    return ingest_records(
        _read_lines(spark, args), args.output, columns, args.multiline
    )


def _build_learners(args: argparse.Namespace) -> dict[str, Learner]:
    tree_learner = TreeLearner(
        args.max_depth, args.min_leaf, args.tolerance, args.min_split, args.weighting
    )
    learners = LEARNERS | {TREE_NAME: tree_learner}
    return {
        MODEL_NAMES[model_type]: learners[MODEL_NAMES[model_type]]
        for model_type in args.models
    }


def _build_settings(args: argparse.Namespace) -> ModellingSettings:
    return ModellingSettings(
        _build_learners(args),
        Design(args.test_share, args.folds, args.seed),
        None if args.no_prune else Pruning(args.prune_threshold, args.min_features),
        FeatureColumns(args.measurements, args.categories),
        {name: SCORERS[name] for name in args.metrics},
    )


def _saved_model_path(args: argparse.Namespace, model_name: str) -> str:
    return f"{args.output}/saved/{folder_name(model_name)}"


def _show_table(title: str, df: DataFrame) -> None:
    print(title)
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run modelling and then exploration."""
    settings = _build_settings(args)
    for name, outputs in run_study(
        _read_lines(spark, args), args.output, settings, args.multiline
    ).models.items():
        _show_table(name, score_sheet(outputs, settings.scorers))


def model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the cleaned table, then validate, fit, evaluate, explain, prune and refit."""
    settings = _build_settings(args)
    records_df = _read_records(spark, args, settings.record_columns)
    for name, outputs in run_modelling(
        records_df, args.output, LINE_KEY, settings
    ).items():
        _show_table(name, score_sheet(outputs, settings.scorers))


def explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the tables behind the exploratory figures, from a stored cleaned table."""
    _show_table("Figures", summarise_figures(run_exploration(spark, args.output)))


def clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the cleaned table only."""
    clean_delivery(_read_lines(spark, args), args.output, args.multiline)
    _show_table(
        "Lines set aside", read_quarantine(spark, args.output).groupBy("reason").count()
    )


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each file's missing columns and damaged lines to <output>/check, and show unusable files first."""
    lines = _read_lines(spark, args)
    files = lines.select("file_name", "file_id").distinct()
    with VersionedFolder(spark, f"{args.output}/check").new_version() as path:
        report = materialize_parquet(
            files.join(Delivery.parse(lines, args.multiline).file_report(), "file_id"),
            path,
        )
    _show_table(
        f"Files (all {report.count():,} are in {path})",
        report.orderBy("usable", "file_name"),
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit models to all samples and save them under <output>/saved."""
    samples_df = labelled_inputs(_read_records(spark, args), LINE_KEY)
    for name, learner in _build_learners(args).items():
        save_models(
            spark, {name: fit_model(samples_df, learner)}, _saved_model_path(args, name)
        )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Class field readings with a model that train saved, and write them to <output>/scored."""
    [saved_model] = load_models(
        spark, _saved_model_path(args, MODEL_NAMES[args.model])
    ).values()
    with VersionedFolder(spark, f"{args.output}/scored").new_version() as path:
        saved_model.predict(
            deduplicate_readings(spark.read.parquet(args.readings))
        ).write.parquet(path)
    print(path)


def _build_parser() -> argparse.ArgumentParser:
    csv, readings, output, training, experiment = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    tree = LEARNERS[TREE_NAME]
    csv.add_argument(
        "csv", help="a CSV file of samples, or a folder or pattern of such files"
    )
    csv.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="let quoted fields hold line breaks",
    )
    readings.add_argument("readings", help="a Parquet table of field readings")
    readings.add_argument(
        "--model", choices=MODEL_NAMES, default="tree", help="the saved model to use"
    )
    output.add_argument("output", help="the study's folder")
    training.add_argument(
        "--models",
        nargs="+",
        choices=MODEL_NAMES,
        default=["tree"],
        help="the models to fit",
    )
    training.add_argument(
        "--max-depth",
        type=int,
        default=tree.max_depth,
        help="the tree's greatest depth",
    )
    training.add_argument(
        "--min-leaf", type=int, default=tree.min_leaf, help="the fewest rows in a leaf"
    )
    training.add_argument(
        "--tolerance",
        type=float,
        default=tree.tolerance,
        help="above 0 for quick, binned splits",
    )
    training.add_argument(
        "--min-split",
        type=int,
        default=tree.min_split,
        help="the fewest rows in a split node",
    )
    training.add_argument(
        "--weighting",
        choices=[BALANCED, UNWEIGHTED],
        default=tree.weighting,
        help="class weights",
    )
    for option, choices, default, help_text in (
        ("--measurements", MEASURED_COLUMNS, MEASUREMENTS, "numeric feature columns"),
        (
            "--categories",
            DESCRIPTIVE_COLUMNS,
            CATEGORIES,
            "categorical feature columns",
        ),
        ("--metrics", SCORERS, METRICS, "the scores to report"),
    ):
        experiment.add_argument(
            option,
            nargs="+",
            choices=choices,
            default=default,
            metavar="NAME",
            help=help_text,
        )
    experiment.add_argument(
        "--test-share",
        type=float,
        default=Design.test_share,
        help="the holdout's share",
    )
    experiment.add_argument(
        "--folds",
        type=int,
        default=Design.n_folds,
        help="the number of validation folds",
    )
    experiment.add_argument(
        "--seed", type=int, default=Design.seed, help="the seed of split and folds"
    )
    experiment.add_argument(
        "--prune-threshold",
        type=float,
        default=Pruning.threshold,
        help="importance to exceed",
    )
    experiment.add_argument(
        "--min-features",
        type=int,
        default=Pruning.floor,
        help="the fewest features to keep",
    )
    experiment.add_argument(
        "--no-prune", action="store_true", help="skip pruning and the reduced model"
    )
    parent_parsers = {
        study: [csv, output, training, experiment],
        model: [csv, output, training, experiment],
        explore: [output],
        clean: [csv, output],
        check: [csv, output],
        train: [csv, output, training],
        score: [readings, output],
    }
    parser = argparse.ArgumentParser(prog="aquagrade", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, parents in parent_parsers.items():
        subparsers.add_parser(
            command.__name__,
            parents=parents,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        ).set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(
        SparkSession.builder.appName("aquagrade")
        .config(map=SESSION_SETTINGS)
        .getOrCreate(),
        args,
    )
