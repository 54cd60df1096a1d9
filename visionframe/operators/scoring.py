"""Batch inference with frozen models on image or feature tables. Images are scored independently, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from visionframe.defaults import BATCH_SIZE, CLASSES, INPUT_SIZE, SEED, TEST_VIEWS
from visionframe.functions import pixels
from visionframe.functions.labels import class_name
from visionframe.functions.pictures import IMAGE_COLUMNS, IMAGE_SCHEMA
from visionframe.functions.pixels import Step
from visionframe.functions.scores import softmax
from visionframe.functions.steps import STANDARD_AUGMENTATION, Augmentation
from visionframe.functions.vectors import argmax, as_columns, is_finite_vector
from visionframe.functions.views import view_scores
from visionframe.models.classifier import (
    BackboneClassifier,
    PictureModel,
    features_of,
    outputs_of,
)
from visionframe.models.convnet import (
    STRIDE,
    ConvNetwork,
    FilterBank,
    prepare_network_input,
)
from visionframe.models.views import can_gather
from visionframe.operators.images import apply_steps, to_picture_row
from visionframe.operators.stages import (
    map_pictures,
    detect_picture_layout,
    iter_pictures,
    nullify_invalid_pictures,
)
from visionframe.operators.tensors import MaxPool
from visionframe.runtime import ship_package

# Networks keyed by (model name, checkpoint epoch). All must have the same type and input size.
Networks = Mapping[tuple[str, int], ConvNetwork | BackboneClassifier]

# Models of any type, keyed by name.
Models = Mapping[str, PictureModel]

# Called once per task; returns a function that maps a batch of preprocessed images to logits.
ModelLoader = Callable[[], Callable[[np.ndarray], np.ndarray]]

STANDARD_STEPS = (pixels.resize, pixels.normalize, pixels.channels_first)

HEAD_SCHEMA = "weight array<double>, bias array<double>, width int"
_SCORES_SCHEMA = "model string, epoch int, logits array<double>"
_FEATURES_SCHEMA = "features array<double>"


def score_pictures(
    images: DataFrame,
    networks: Networks,
    augmentation: Augmentation | None = None,
    keep_features: bool = False,
) -> DataFrame:
    """Return one row per image and network, with the ``model``, ``epoch`` and ``logits``.

    Logits are null for invalid frames. Each image is preprocessed once for all networks. If ``augmentation`` is given,
    its validation steps are applied using each row's ``draw`` column; otherwise images are not augmented.
    """
    network_list = list(networks.values())
    extract_features = network_list[0].together(network_list)
    input_size = network_list[0].input_size

    def score(image: np.ndarray, draw: dict | None = None) -> Iterator[tuple]:
        resized = pixels.to_square(image, input_size)
        all_features = extract_features(
            pixels.normalize(
                augmentation.apply("valid", resized, draw) if augmentation else resized
            )
        )
        for index, (key, network) in enumerate(networks.items()):
            features = all_features.then(itemgetter(index))
            yield *key, features.then(network.head.logits), (
                features if keep_features else None
            )

    null_rows = [(*key, None, None) for key in networks]
    scored_df = map_pictures(
        images,
        score,
        f"{_SCORES_SCHEMA}, {_FEATURES_SCHEMA}",
        ["draw"] if augmentation else [],
        otherwise=null_rows,
    )
    return scored_df if keep_features else scored_df.drop("features")


def to_named_models(networks: Networks) -> dict[str, PictureModel]:
    """Return the networks as models keyed by ``<model>@<epoch>``."""
    return {f"{model}@{epoch}": network for (model, epoch), network in networks.items()}


def apply_models(
    images: DataFrame, models: Models, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return one row per image and ``model``, with the model's ``input_size`` and ``outputs``, without augmentation.

    Outputs are computed in single precision and are null for invalid frames.
    """
    input_sizes = {name: model.input_size for name, model in models.items()}
    runners = {name: outputs_of(model, batch_size) for name, model in models.items()}

    def predict(image: np.ndarray) -> Iterator[tuple]:
        tensors = {
            size: pixels.normalize(pixels.to_square(image, size), np.float32)
            for size in set(input_sizes.values())
        }
        for name, size in input_sizes.items():
            yield name, size, runners[name](tensors[size])

    null_rows = [(*entry, None) for entry in input_sizes.items()]
    return map_pictures(
        images,
        predict,
        "model string, input_size int, outputs array<double>",
        otherwise=null_rows,
    )


def decode_predictions(
    scored_df: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Replace ``logits`` with the predicted class name and one probability column per class."""
    logits = F.col("logits")
    predicted_class = class_name(argmax(logits), classes).alias("class_name")
    return scored_df.select(
        "*", predicted_class, *as_columns(softmax(logits, len(classes)), classes)
    ).drop("logits")


def score_views(
    images: DataFrame,
    models: Models,
    views: int = TEST_VIEWS,
    key: str = "line_no",
    seed: int = SEED,
    *,
    augmentation: Augmentation = STANDARD_AUGMENTATION,
    batch_size: int = BATCH_SIZE,
    keep_features: bool = False,
) -> DataFrame:
    """Run test-time augmentation, scoring a separate set of ``views`` random views of each image with each ``model``.

    ``view_no`` indexes an image's views across all models. A row with an ``input_size`` has already been downscaled
    and is scored only by models with that input size. Views are generated and scored in the same stage, so only their
    random draws and ``logits`` leave it. ``keep_features`` also returns the input features of each model's ``head``.
    """
    view_draws = augmentation.draws("test", key, range(len(models) * views), seed)
    if models and all(
        can_gather(model, augmentation.test) for model in models.values()
    ):
        scored_df = _score_standard_views(images, models, views, view_draws)
        return scored_df if keep_features else scored_df.drop("features")
    runners = {
        name: (features_of if keep_features else outputs_of)(model, batch_size)
        for name, model in models.items()
    }
    view_models = [entry for entry in models.items() for _ in range(views)]

    def score_view(name: str, resized: np.ndarray, draw: dict) -> tuple:
        result = runners[name](augmentation.tensor("test", resized, draw))
        return (
            (result.then(models[name].head.logits), result)
            if keep_features
            else (result, None)
        )

    def score(
        image: np.ndarray, draws: list[dict], input_size: int | None = None
    ) -> Iterator[tuple]:
        for size in (
            [input_size]
            if input_size
            else {model.input_size for model in models.values()}
        ):
            resized = pixels.to_square(image, size)
            for view_no, (draw, (name, model)) in enumerate(
                zip(draws, view_models, strict=True)
            ):
                if model.input_size == size:
                    logits, features = score_view(name, resized, draw)
                    yield name, logits, view_no, draw, features

    with_draws_df = images.withColumn("draws", view_draws)
    input_cols = [
        name for name in ("draws", "input_size") if name in with_draws_df.columns
    ]
    output_schema = f"model string, logits array<double>, view_no int, draw {augmentation.draw_type}, {_FEATURES_SCHEMA}"
    scored_df = map_pictures(
        with_draws_df, score, output_schema, input_cols, input_cols
    )
    return scored_df if keep_features else scored_df.drop("features")


def extract_pooled_features(
    images: DataFrame, filters: FilterBank, pool: MaxPool = MaxPool(8, 8, 8)
) -> DataFrame:
    """Replace each image with ``features``, its max-pooled filter responses at the network's input size."""
    map_size = len(range(0, INPUT_SIZE, STRIDE))
    if not pool.fits(map_size, map_size):
        raise ValueError(f"{pool} does not fit maps of {map_size} x {map_size}.")

    def extract(image: np.ndarray) -> Iterator[tuple]:
        feature_maps = filters.maps(
            prepare_network_input(pixels.resize(image))
        ).reshape(-1, map_size, map_size)
        yield (pool.apply(feature_maps).astype(np.float32).ravel(),)

    return map_pictures(images, extract, "features array<float>")


def score_with_model(
    images: DataFrame,
    load_model: ModelLoader,
    steps: Sequence[Step] = STANDARD_STEPS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Replace each image with the ``logits`` of a user-supplied model, after applying the preprocessing ``steps``.

    The steps start from an RGB array and must produce the same shape for every image. ``load_model`` must be picklable;
    :class:`visionframe.models.onnx.OnnxModel` is one such loader. Logits are null for invalid frames.
    """
    passthrough_fields = [
        field
        for field in images.schema
        if field.name not in detect_picture_layout(images.columns)[0]
    ]
    passthrough_cols = [field.name for field in passthrough_fields]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = load_model()
        for batch in batches:
            logits = []
            for start in range(0, len(batch), batch_size):
                batch_images = list(iter_pictures(batch.slice(start, batch_size)))
                preprocessed = [
                    apply_steps(image, steps)
                    for image in batch_images
                    if image is not None
                ]
                scores = iter(
                    np.asarray(predict(np.stack(preprocessed)), np.float64)
                    if preprocessed
                    else ()
                )
                logits.extend(
                    None if image is None else next(scores) for image in batch_images
                )
            columns = [
                *batch.select(passthrough_cols).columns,
                pa.array(logits, pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*passthrough_cols, "logits"])

    ship_package(images.sparkSession)
    schema = StructType(
        [*passthrough_fields, StructField("logits", ArrayType(DoubleType()))]
    )
    return nullify_invalid_pictures(images).mapInArrow(score_partition, schema)


def score_features(
    features: DataFrame, heads_df: DataFrame, on: Sequence[str] = ("model",)
) -> DataFrame:
    """Apply each linear head to the feature vectors of its ``model``, returning one row per vector and head.

    ``logits`` is null if the vector has the wrong length or non-finite values. ``heads_df`` has the join keys ``on``
    and the ``HEAD_SCHEMA`` columns: the row-major weight matrix, the bias and the feature count.
    """
    width = F.col("width")

    def compute_logit(bias: Column, index: Column) -> Column:
        products = F.zip_with(
            "features", F.slice("weight", index * width + 1, width), lambda x, w: x * w
        )
        return F.aggregate(products, bias, lambda acc, product: acc + product)

    logits = F.when(
        is_finite_vector(F.col("features"), width), F.transform("bias", compute_logit)
    )
    return (
        features.join(heads_df, list(on))
        .withColumn("logits", logits)
        .drop("features", "weight", "bias", "width")
    )


def _score_standard_views(
    images: DataFrame, models: Mapping[str, ConvNetwork], views: int, draws: Column
) -> DataFrame:
    """Implement :func:`score_views` with a column function. Python only loads each image, once per input size."""
    input_sizes = [model.input_size for model in models.values()]

    def load_resized(
        image: np.ndarray, input_size: int | None = None
    ) -> Iterator[tuple]:
        for size in [input_size] if input_size else set(input_sizes):
            yield size, *to_picture_row(pixels.shrunk(image, size))

    input_df = images.drop("draws", "model", "logits", "view_no", "draw", "features")
    input_cols = ["input_size"] if "input_size" in input_df.columns else []
    resized_df = map_pictures(
        input_df, load_resized, f"input_size int, {IMAGE_SCHEMA}", input_cols
    )
    views_df = resized_df.select("*", F.posexplode(draws).alias("view_no", "draw"))
    model_index = (F.col("view_no") / views).cast("int")
    matched_df = views_df.filter(
        F.col("input_size") == F.get(F.lit(input_sizes), model_index)
    )
    scored_df = matched_df.withColumn(
        "_scores", view_scores(matched_df, list(models.values()), model_index)
    )
    passthrough_cols = resized_df.drop("input_size", *IMAGE_COLUMNS).columns
    model_name = F.get(F.lit(list(models)), model_index)
    return scored_df.select(
        *passthrough_cols,
        model_name.alias("model"),
        "_scores.logits",
        "view_no",
        "draw",
        "_scores.features",
    )
