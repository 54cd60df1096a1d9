"""Prepare data for, train, apply and compare image classifiers on Apache Spark."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from visionframe import defaults
from visionframe.functions import pixels
from visionframe.jobs import (
    cross_validation,
    experiment,
    ingest,
    own_metrics,
    own_models,
    predict,
    prepare,
    train,
)
from visionframe.jobs.data_folder import DataFolder, open_data_folder
from visionframe.jobs.recipes import ADAM, KEEP_BEST, STEADY, TRANSFER, Recipe
from visionframe.models.classifier import load_picture_model
from visionframe.models.onnx import OnnxModel
from visionframe.operators.evaluation import PASS_KEY
from visionframe.operators.manifests import attach_frames, get_labelled_lines
from visionframe.operators.scoring import (
    Models,
    Networks,
    to_named_models,
    score_with_model,
)
from visionframe.plans import (
    ensembles,
    evaluation,
    histories,
    images,
    manifests,
    scoring,
    training,
)
from visionframe.runtime import build_session, repartition_small_scan
from visionframe.sources.bucketed_frames import (
    write_bucketed_frames,
    read_bucketed_frames,
    update_bucketed_frames,
)
from visionframe.sources.checkpoints import read_checkpoints, restore_networks
from visionframe.sources.fetch import FetchPolicy, fetch_photos
from visionframe.sources.folders import FILES_PER_SCAN
from visionframe.sources.histories import history_store, merge_results
from visionframe.sources.manifests import read_manifest
from visionframe.sources.photo_table import PhotoTable
from visionframe.sources.pictures import publish_wide
from visionframe.sources.sharded_checkpoints import (
    ShardedCheckpoints,
    split_into_shards,
)
from visionframe.sources.versions import VersionedFolder
from visionframe.streaming import live_tables, pictures
from visionframe.streaming.runner import FILES_PER_BATCH, read_table_stream

RECIPES = {"adam": ADAM, "keep-best": KEEP_BEST, "steady": STEADY}
LIVE_TABLES = {
    "pass-metrics": live_tables.PassMetrics,
    "epoch-losses": live_tables.EpochLosses,
    "best-epochs": live_tables.BestEpochs,
    "blends": live_tables.Blends,
}
QUERIES = {
    name: query
    for module in (
        manifests,
        images,
        scoring,
        training,
        evaluation,
        ensembles,
        histories,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(build_session(f"visionframe {args.command}"), args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _audit(spark: SparkSession, args: Arguments) -> None:
    """List the manifest lines of a data folder that need fixing."""
    with _open_data(spark, args) as data:
        _publish_result(data.audit(), args.output)


def _prepare(spark: SparkSession, args: Arguments) -> None:
    """Store a split, resized and augmented dataset."""
    with _open_data(spark, args) as data:
        options = {"augmentation": args.steps, "lines_per_part": args.lines_per_part}
        prepare.prepare_dataset(data, args.output, args.views, **options).groupBy(
            "split"
        ).count().show()


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train a classifier on the labelled photos, starting from a stored model."""
    stored = read_checkpoints(spark, args.checkpoints)
    options = {"frozen": args.frozen, "start_epoch": args.start_epoch}
    with _open_data(spark, args) as data:
        results = train.train_classifier(
            data, stored, args.model, args.output, _build_recipe(args), **options
        )
    results.history().filter("is_best").drop("is_best").show(
        truncate=False, vertical=True
    )
    print(results.path)


def _compare(spark: SparkSession, args: Arguments) -> None:
    """Fine-tune every stored model, whole and half frozen, and compare the runs."""
    with _open_data(spark, args) as data:
        stored = read_checkpoints(spark, args.checkpoints)
        history = train.compare_finetuning(
            data, stored, args.output, _build_recipe(args), args.start_epoch
        )
    history.filter("is_best").drop("is_best", "confusion").orderBy("loss").show(
        truncate=False
    )


def _predict(spark: SparkSession, args: Arguments) -> None:
    """Write a submission for the unlabelled photos from one network or a blend of several."""
    _write_submission(spark, args, to_named_models(_load_networks(spark, args)))


def _predict_models(spark: SparkSession, args: Arguments) -> None:
    """Write a submission for the unlabelled photos from your own ONNX files or saved classifiers."""
    _write_submission(spark, args, _load_models(spark, args))


def _validate_models(spark: SparkSession, args: Arguments) -> None:
    """Evaluate your own ONNX files or saved classifiers on the labelled pictures of a table."""
    inputs = (
        _manifest(spark, args),
        _read_images(spark, args),
        _load_models(spark, args),
    )
    _publish_result(
        own_models.validate_models(*inputs, args.classes, _get_model_batch_size(args)),
        args.output,
    )


def _explain_model(spark: SparkSession, args: Arguments) -> None:
    """Write how far hiding each patch of each labelled picture lowers your own model's logit for its class."""
    inputs = (
        _manifest(spark, args),
        _read_images(spark, args),
        load_picture_model(spark, args.onnx, args.input_size),
    )
    own_models.explain_model(
        *inputs, args.output, args.patch, args.classes, _get_model_batch_size(args)
    )
    print(VersionedFolder(spark, args.output).current())


def _evaluate(spark: SparkSession, args: Arguments) -> None:
    """Judge every group of a Parquet table of labels and logits by your own metric functions."""
    scores = spark.read.parquet(args.scores)
    values = own_metrics.report_custom_metrics(
        scores, args.metrics, args.output, args.by, args.classes
    )
    values.groupBy("metric", "failed").count().show()
    print(VersionedFolder(spark, args.output).current())


def _cross_validate(spark: SparkSession, args: Arguments) -> None:
    """Cross-validate a linear head on the stored features of each backbone, and write a submission for each."""
    test = read_manifest(spark, args.test_manifest).filter("fault IS NULL")
    inputs = _manifest(spark, args), test, spark.read.parquet(args.features)
    cross_validation.cross_validate(
        *inputs, args.output, args.folds, dict(args.widths), args.classes
    )
    print(VersionedFolder(spark, args.output).current())


def _shard_checkpoints(spark: SparkSession, args: Arguments) -> None:
    """Copy checkpoints into a sharded store, from which the workers of predict load them themselves."""
    ShardedCheckpoints(spark, args.output).save(
        split_into_shards(read_checkpoints(spark, args.checkpoints))
    )


def _extract_features(spark: SparkSession, args: Arguments) -> None:
    """Write the features that your own ONNX backbones give every picture of a table."""
    own_models.extract_features(
        _read_images(spark, args),
        _load_models(spark, args),
        args.output,
        _get_model_batch_size(args),
    )
    print(VersionedFolder(spark, args.output).current())


def _train_backbone(spark: SparkSession, args: Arguments) -> None:
    """Train a classifier on the labelled photos, on top of your own frozen ONNX backbone."""
    backbone = OnnxModel.at(spark, args.onnx, args.input_size)
    with _open_data(spark, args) as data:
        history = own_models.train_on_backbone(
            data, backbone, args.output, _apply_recipe_overrides(TRANSFER, args)
        )
    history.filter(history["epoch"] == args.epochs - 1).drop(
        "weights", "confusion"
    ).show()
    print(VersionedFolder(spark, f"{args.output}/classifiers").current())


def _experiment(spark: SparkSession, args: Arguments) -> None:
    """Train, keep the best model and write a submission with it."""
    stored = read_checkpoints(spark, args.checkpoints)
    options = {"frozen": args.frozen, "start_epoch": args.start_epoch}
    with _open_data(spark, args) as data:
        experiment.run_experiment(
            data, stored, args.model, args.output, _build_recipe(args), **options
        )
    print(f"{VersionedFolder(spark, f'{args.output}/prediction').current()}/submission")


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score a Parquet table of frames or pictures with an ONNX model."""
    model = OnnxModel.at(spark, args.onnx)
    batch_size = _get_model_batch_size(args)
    steps = [
        partial(pixels.to_square, side=args.input_size),
        pixels.normalize,
        pixels.channels_first,
    ]
    _publish_result(
        score_with_model(_read_images(spark, args), model, steps, batch_size),
        args.output,
    )


def _fetch(spark: SparkSession, args: Arguments) -> None:
    """Download a Parquet table of image_id and url into a photo folder."""
    limits = {
        "host_connections": args.host_connections,
        "pause": args.pause,
        "attempts": args.attempts,
    }
    policy = FetchPolicy(args.seconds, schemes=args.schemes, **limits)
    fetch_photos(spark.read.parquet(args.urls), args.output, policy).groupBy(
        "fetched"
    ).count().show()


def _ingest_photos(spark: SparkSession, args: Arguments) -> None:
    """Make a table equal to the photos of a data folder, decoding only those that are new or changed."""
    stored = ingest.ingest_photos(spark, args.data, args.output, args.photos_per_chunk)
    PhotoTable(spark, args.output).runs().orderBy("run", ascending=False).limit(
        1
    ).show()
    _print_counts(stored)


def _compact_photos(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the table of ingest-photos in order of ids, after which its earlier versions can be cleared out."""
    if not (table := PhotoTable(spark, args.output)).exists():
        raise FileNotFoundError(f"There is no table of photos in {args.output}.")
    table.compact()


def _bucket_frames(spark: SparkSession, args: Arguments) -> None:
    """Store a table of frames in buckets by id, so that label-frames need not shuffle them for any manifest."""
    print(
        f"{write_bucketed_frames(_read_images(spark, args), args.output).buckets} buckets"
    )


def _update_frames(spark: SparkSession, args: Arguments) -> None:
    """Add, replace or remove frames in the output of bucket-frames, writing only the changes."""
    removed = spark.read.parquet(args.removed) if args.removed else None
    print(
        f"{update_bucketed_frames(_read_images(spark, args), args.output, removed).frames.count()} frames"
    )


def _label_frames(spark: SparkSession, args: Arguments) -> None:
    """Store every line of a labelled manifest with its frame from the output of bucket-frames."""
    lines = get_labelled_lines(_manifest(spark, args), args.classes)
    labelled = attach_frames(lines, *read_bucketed_frames(spark, args.folder))
    publish_wide(labelled, args.output).groupBy("status").count().show()


def _ingest_manifests(spark: SparkSession, args: Arguments) -> None:
    """Check delivered manifests line by line and store the good lines."""
    _print_counts(
        ingest.ingest_manifests(spark, args.folder, args.output, args.classes)
    )


def _ingest_results(spark: SparkSession, args: Arguments) -> None:
    """Read per-run result files into one table, and merge them into a history store if one is named."""
    stored = ingest.ingest_results(spark, args.folder, args.output)
    if args.store:
        merge_results(history_store(spark, args.store), stored.accepted)
    _print_counts(stored)


def _watch_photos(spark: SparkSession, args: Arguments) -> None:
    """Append photos to a table as they land in a data folder."""
    pictures.start_photo_ingest(
        spark, args.data, args.output, args.files_per_batch, args.interval
    ).awaitTermination()


def _watch_frames(spark: SparkSession, args: Arguments) -> None:
    """Diagnose frames as their Parquet files land in a folder."""
    frames = read_table_stream(spark, args.folder, "leaf_images", args.files_per_batch)
    query = pictures.start_diagnosis(
        frames, _load_networks(spark, args), args.output, args.classes, args.interval
    )
    query.awaitTermination()


def _watch_logs(spark: SparkSession, args: Arguments) -> None:
    """Keep a summary current as the Parquet files of a log land in a folder."""
    table = LIVE_TABLES[args.summary](spark, args.output)
    rows = read_table_stream(spark, args.folder, table.source, args.files_per_batch)
    table.follow(rows, args.interval, args.state_partitions).awaitTermination()
    table.read().show()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a folder of the standard tables."""
    _publish_result(QUERIES[args.name](spark, args.tables), args.output)


def _open_data(
    spark: SparkSession, args: Arguments
) -> AbstractContextManager[DataFolder]:
    caching = {"cache": args.cache, "photos_per_chunk": args.photos_per_chunk}
    return open_data_folder(
        spark, args.data, args.classes, args.ingested, args.resize, **caching
    )


def _build_recipe(args: Arguments) -> Recipe:
    return _apply_recipe_overrides(RECIPES[args.recipe], args)


def _apply_recipe_overrides(recipe: Recipe, args: Arguments) -> Recipe:
    return replace(
        recipe,
        epochs=args.epochs,
        batch_size=args.batch_size or recipe.batch_size,
        augmentation=args.steps,
    )


def _get_model_batch_size(args: Arguments) -> int:
    return args.batch_size or defaults.BATCH_SIZE


def _manifest(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_manifest(spark, args.manifest, args.classes).filter("fault IS NULL")


def _read_images(spark: SparkSession, args: Arguments) -> DataFrame:
    ingested = PhotoTable(spark, args.pictures)
    return repartition_small_scan(
        ingested.read() if ingested.exists() else spark.read.parquet(args.pictures)
    )


def _load_models(spark: SparkSession, args: Arguments) -> Models:
    return {
        name: load_picture_model(spark, path, size) for name, path, size in args.models
    }


def _write_submission(spark: SparkSession, args: Arguments, models: Models) -> None:
    with _open_data(spark, args) as data:
        options = {
            "augmentation": args.steps,
            "batch_size": _get_model_batch_size(args),
            "lines_per_part": args.lines_per_part,
        }
        predict.predict(data, models, args.output, args.weights, args.views, **options)
    print(f"{VersionedFolder(spark, args.output).current()}/submission")


def _load_networks(spark: SparkSession, args: Arguments) -> Networks:
    if (sharded := ShardedCheckpoints(spark, args.checkpoints)).exists():
        return sharded.restore(args.networks, len(args.classes))
    return restore_networks(
        read_checkpoints(spark, args.checkpoints), args.networks, len(args.classes)
    )


def _publish_result(result: DataFrame, output: str | None) -> None:
    if output is None:
        result.show()
        return
    publish_wide(result, output)
    print(VersionedFolder(result.sparkSession, output).current())


def _print_counts(stored: ingest.Ingested) -> None:
    print(
        f"{stored.accepted.count()} rows stored, {stored.quarantined.count()} quarantined"
    )


def _checkpoint_key(text: str) -> tuple[str, int]:
    model, _, epoch = text.rpartition("@")
    if not model or not epoch.isdigit():
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form MODEL@EPOCH")
    return model, int(epoch)


def _model_file(text: str) -> tuple[str, str, int | None]:
    if not (parts := re.fullmatch(r"([^=]+)=(.+?)(?:@(\d+))?", text)):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not of the form NAME=PATH[@SIZE]"
        )
    return parts[1], parts[2], parts[3] and int(parts[3])


def _feature_width(text: str) -> tuple[str, int]:
    model, _, width = text.rpartition("=")
    if not model or not width.isdigit():
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form MODEL=WIDTH")
    return model, int(width)


def _own_code(text: str) -> Any:
    """An object of an importable module. A module of your own travels with the tasks, so workers need not have it."""
    name, _, attribute = text.partition(":")
    try:
        module = importlib.import_module(name)
        found = getattr(module, attribute)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is no MODULE:NAME that can be imported: {error}"
        ) from error
    if not name.startswith(f"{__package__}."):
        cloudpickle.register_pickle_by_value(module)
    return found


_IMPORT_OPTION = {"type": _own_code, "metavar": "MODULE:NAME"}
_OPTIONS = {
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of %(choices)s"},
    "summary": {"choices": LIVE_TABLES},
    "--tables": {"required": True, "help": "folder of the standard tables"},
    "--data": {"required": True, "help": "folder with train.csv, test.csv and images/"},
    "--ingested": {
        "help": "output of ingest-photos or watch-photos, to use instead of decoding images/"
    },
    "--cache": {
        "help": "folder that keeps decoded photos for later jobs on the same data, and across stops"
    },
    "--classes": {
        "nargs": "+",
        "default": defaults.CLASSES,
        "help": "indicator columns in label order",
    },
    "--resize": {
        "choices": pixels.RESIZE_METHODS,
        "default": "nearest",
        "help": "how photos get the input size",
    },
    "--folder": {"required": True, "help": "folder to read"},
    "--pictures": {
        "required": True,
        "help": "Parquet table of frames or pictures, or output of ingest-photos",
    },
    "--removed": {"help": "Parquet table with the image_id of each frame to take out"},
    "--onnx": {"required": True, "help": "model file that all executors can read"},
    "--models": {
        "required": True,
        "nargs": "+",
        "type": _model_file,
        "metavar": "NAME=PATH[@SIZE]",
    },
    "--input-size": {
        "type": int,
        "default": defaults.INPUT_SIZE,
        "help": "side of the square that the model takes",
    },
    "--manifest": {"required": True, "help": "labelled manifest as CSV"},
    "--test-manifest": {"required": True, "help": "unlabelled manifest as CSV"},
    "--features": {
        "required": True,
        "help": "Parquet table of image_id, model and features",
    },
    "--widths": {
        "nargs": "+",
        "type": _feature_width,
        "default": defaults.FEATURE_WIDTHS,
        "metavar": "MODEL=WIDTH",
    },
    "--folds": {
        "type": int,
        "default": 5,
        "help": "parts that the labelled pictures are dealt into",
    },
    "--patch": {
        "type": int,
        "default": 32,
        "help": "side of the squares that are hidden",
    },
    "--scores": {"required": True, "help": "Parquet table with label and logits"},
    "--by": {"nargs": "*", "default": PASS_KEY, "help": "columns that make a group"},
    "--metrics": {**_IMPORT_OPTION, "required": True, "help": "your metrics by name"},
    "--steps": {
        **_IMPORT_OPTION,
        "default": "visionframe.functions.steps:STANDARD_AUGMENTATION",
        "help": "augmentation",
    },
    "--photos-per-chunk": {
        "type": int,
        "default": FILES_PER_SCAN,
        "help": "the most work that a stop can lose",
    },
    "--lines-per-part": {
        "type": int,
        "help": "keep results in parts of so many lines, and redo only changed parts",
    },
    "--host-connections": {
        "type": int,
        "default": FetchPolicy.host_connections,
        "help": "most requests to one host",
    },
    "--pause": {
        "type": float,
        "default": FetchPolicy.pause,
        "help": "seconds between a connection's requests",
    },
    "--attempts": {
        "type": int,
        "default": FetchPolicy.attempts,
        "help": "most tries after failures that may pass",
    },
    "--urls": {"required": True, "help": "Parquet table of image_id and url"},
    "--seconds": {
        "type": float,
        "default": FetchPolicy.seconds,
        "help": "time limit of each download",
    },
    "--schemes": {
        "nargs": "+",
        "default": FetchPolicy.schemes,
        "help": "URL schemes that may be fetched",
    },
    "--store": {"help": "history store to merge into"},
    "--checkpoints": {"required": True, "help": "checkpoint store or Parquet table"},
    "--networks": {
        "required": True,
        "nargs": "+",
        "type": _checkpoint_key,
        "metavar": "MODEL@EPOCH",
    },
    "--weights": {
        "nargs": "+",
        "type": float,
        "help": "blend weight of each model; equal if left out",
    },
    "--views": {
        "type": int,
        "default": defaults.TEST_VIEWS,
        "help": "random views of each unlabelled photo",
    },
    "--model": {"default": defaults.MAIN_MODEL, "help": "stored model to start from"},
    "--frozen": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "train the head only",
    },
    "--start-epoch": {
        "type": int,
        "default": defaults.FINAL_EPOCH,
        "help": "stored epoch to start from",
    },
    "--recipe": {
        "choices": RECIPES,
        "default": "keep-best",
        "help": "optimiser, schedule, loss and tracked metrics",
    },
    "--epochs": {
        "type": int,
        "default": defaults.EPOCHS,
        "help": "passes over the training photos",
    },
    "--batch-size": {
        "type": int,
        "help": "pictures in a batch; if left out, as the recipe or the job has it",
    },
    "--state-partitions": {
        "type": int,
        "help": "fixed at the first start; if left out, the shuffle width",
    },
    "--files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "most files in a micro-batch",
    },
    "--interval": {
        "help": "how often to look, such as '1 minute'; if left out, catch up and stop"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="visionframe", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        run: Callable[[SparkSession, Arguments], None],
        *options: str,
        prints: bool = False,
    ) -> None:
        name = run.__name__.strip("_").replace("_", "-")
        layout = argparse.ArgumentDefaultsHelpFormatter
        command = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, formatter_class=layout
        )
        command.set_defaults(run=run)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        purpose = "folder to write to" + (
            "; if left out, the first rows are printed" if prints else ""
        )
        command.add_argument("--output", required=not prints, help=purpose)

    data = (
        "--data",
        "--ingested",
        "--cache",
        "--photos-per-chunk",
        "--classes",
        "--resize",
    )
    recipe = (
        "--checkpoints",
        "--start-epoch",
        "--recipe",
        "--epochs",
        "--batch-size",
        "--steps",
    )
    submitting = ("--weights", "--views", "--steps", "--batch-size", "--lines-per-part")
    watching = ("--files-per-batch", "--interval")
    add(_audit, *data, prints=True)
    add(_prepare, *data, "--views", "--steps", "--lines-per-part")
    add(_train, *data, *recipe, "--model", "--frozen")
    add(_compare, *data, *recipe)
    add(_predict, *data, "--checkpoints", "--networks", *submitting)
    add(_experiment, *data, *recipe, "--model", "--frozen")
    add(
        _train_backbone,
        *data,
        "--onnx",
        "--input-size",
        "--epochs",
        "--batch-size",
        "--steps",
    )
    add(_predict_models, *data, "--models", *submitting)
    add(
        _validate_models,
        "--manifest",
        "--pictures",
        "--models",
        "--classes",
        "--batch-size",
        prints=True,
    )
    add(
        _explain_model,
        "--manifest",
        "--pictures",
        "--onnx",
        "--input-size",
        "--patch",
        "--classes",
        "--batch-size",
    )
    add(_extract_features, "--pictures", "--models", "--batch-size")
    add(
        _cross_validate,
        "--manifest",
        "--test-manifest",
        "--features",
        "--widths",
        "--folds",
        "--classes",
    )
    add(_evaluate, "--scores", "--metrics", "--by", "--classes")
    add(_shard_checkpoints, "--checkpoints")
    add(_score, "--pictures", "--onnx", "--input-size", "--batch-size", prints=True)
    add(
        _fetch,
        "--urls",
        "--seconds",
        "--schemes",
        "--host-connections",
        "--pause",
        "--attempts",
    )
    add(_ingest_photos, "--data", "--photos-per-chunk")
    add(_compact_photos)
    add(_bucket_frames, "--pictures")
    add(_update_frames, "--pictures", "--removed")
    add(_label_frames, "--manifest", "--folder", "--classes")
    add(_ingest_manifests, "--folder", "--classes")
    add(_ingest_results, "--folder", "--store")
    add(_watch_photos, "--data", *watching)
    add(
        _watch_frames, "--folder", "--checkpoints", "--networks", "--classes", *watching
    )
    add(_watch_logs, "summary", "--folder", "--state-partitions", *watching)
    add(_query, "name", "--tables", prints=True)
    return parser
