"""CLI tests against a typical user data folder with synthetic photos and labels."""

import csv
from pathlib import Path

import numpy as np
import pytest

from tests.support import awkward as made_up
from tests.support.onnx_files import channel_mean_model
from visionframe.cli import QUERIES, main
from visionframe.jobs.ingest import read_ingested_photos
from visionframe.models.convnet import ConvNetwork, FilterBank
from visionframe.models.linear import LinearHead
from visionframe.sources.checkpoints import networks_to_dataframe, open_checkpoint_store
from visionframe.streaming.pictures import read_diagnoses


@pytest.fixture(scope="module")
def trees(spark, tmp_path_factory):
    """Return CLI arguments for a dataset with two custom classes: oak (red photos) and elm (blue photos)."""
    root = tmp_path_factory.mktemp("trees")
    (root / "images").mkdir()
    for index in range(24):
        colour = np.array([(220, 20, 20), (20, 20, 220)][index % 2], np.uint8) + index
        (root / f"images/t{index}.jpg").write_bytes(
            made_up.encode_png(np.tile(colour, (6, 9, 1)))
        )
    (root / "train.csv").write_text(
        "image_id,oak,elm\n" + "".join(f"t{n},{1 - n % 2},{n % 2}\n" for n in range(20))
    )
    (root / "test.csv").write_text("image_id\nt23\nt20\nlost\nt21\n")
    return ["--data", str(root), "--classes", "oak", "elm"]


@pytest.fixture(scope="module")
def pretrained(spark, tmp_path_factory):
    """Return the path of a checkpoint store holding a four-class network with one red and one blue filter."""
    red_filter = np.tile([1.0, 0.0, -1.0], 25) / 25
    network = ConvNetwork(
        FilterBank(np.array([red_filter, -red_filter]), np.zeros(2)),
        LinearHead.zeros(4, 2),
    )
    root = str(tmp_path_factory.mktemp("pretrained"))
    open_checkpoint_store(spark, root).upsert(
        networks_to_dataframe(spark, {("vgg", 29): network})
    )
    return root


def last_stdout_line(capsys):
    return capsys.readouterr().out.strip().splitlines()[-1]


def test_train_then_predict(trees, pretrained, tmp_path, capsys):
    model_args = ["--checkpoints", pretrained, "--model", "vgg", "--no-frozen"]
    main(
        [
            "train",
            *trees,
            *model_args,
            "--epochs",
            "4",
            "--batch-size",
            "2",
            "--output",
            f"{tmp_path}/model",
        ]
    )
    assert Path(last_stdout_line(capsys), "history_csv/run=vgg/split=valid").is_dir()

    trained_args = [
        "--checkpoints",
        f"{tmp_path}/model/checkpoints",
        "--networks",
        "vgg@3",
    ]
    main(["predict", *trees, *trained_args, "--output", f"{tmp_path}/prediction"])
    [csv_path] = Path(last_stdout_line(capsys)).glob("*.csv")
    header, *rows = csv.reader(csv_path.read_text().splitlines())
    assert header == ["oak", "elm", "image_id"]
    predictions = [(image_id, oak and float(oak) > 0.5) for oak, _, image_id in rows]
    assert predictions == [("t23", False), ("t20", True), ("lost", ""), ("t21", False)]


def test_compare_prints_one_line_per_run(trees, pretrained, tmp_path, capsys):
    main(
        [
            "compare",
            *trees,
            "--checkpoints",
            pretrained,
            "--epochs",
            "1",
            "--output",
            str(tmp_path),
        ]
    )
    assert {"vgg_whole", "vgg_half", "oak_auc"} <= set(
        capsys.readouterr().out.replace("|", " ").split()
    )


def test_score_applies_onnx_model_to_normalized_images(
    spark, awkward, tmp_path, capsys
):
    pytest.importorskip("onnxruntime")
    (tmp_path / "means.onnx").write_bytes(channel_mean_model())
    frames_path = f"{awkward}/leaf_images.parquet"
    main(
        [
            "score",
            "--pictures",
            frames_path,
            "--onnx",
            f"{tmp_path}/means.onnx",
            "--output",
            f"{tmp_path}/scores",
        ]
    )
    flat_row = (
        spark.read.parquet(last_stdout_line(capsys)).filter("image_id = 'flat'").first()
    )
    assert flat_row.logits == pytest.approx([1.3070, -0.2850, -1.6302], abs=5e-3)


def test_custom_backbone_end_to_end(spark, trees, tmp_path, capsys):
    pytest.importorskip("onnxruntime")
    (tmp_path / "means.onnx").write_bytes(channel_mean_model())
    onnx_args = ["--onnx", f"{tmp_path}/means.onnx", "--input-size", "31"]
    main(
        [
            "train-backbone",
            *trees,
            *onnx_args,
            "--epochs",
            "3",
            "--batch-size",
            "8",
            "--output",
            f"{tmp_path}/model",
        ]
    )
    assert last_stdout_line(capsys).endswith("classifiers/000001-epoch2")

    model_args = ["--models", f"own={tmp_path}/model/classifiers"]
    main(["predict-models", *trees, *model_args, "--output", f"{tmp_path}/prediction"])
    [csv_path] = Path(last_stdout_line(capsys)).glob("*.csv")
    _, *rows = csv.reader(csv_path.read_text().splitlines())
    assert [oak and float(oak) > 0.5 for oak, *_ in rows] == [False, True, "", False]

    main(["ingest-photos", *trees[:2], "--output", f"{tmp_path}/photos"])
    image_args = ["--pictures", f"{tmp_path}/photos"]
    label_args = ["--manifest", f"{trees[1]}/train.csv", *trees[2:]]
    main(
        [
            "validate-models",
            *image_args,
            *label_args,
            *model_args,
            "--output",
            f"{tmp_path}/report",
        ]
    )
    report = spark.read.parquet(last_stdout_line(capsys)).first()
    assert (report.model, report.input_size, report.n, report.accuracy) == (
        "own",
        31,
        20,
        1.0,
    )
    main(
        [
            "extract-features",
            *image_args,
            "--models",
            f"m={tmp_path}/means.onnx@5",
            "--output",
            f"{tmp_path}/features",
        ]
    )
    features_path = last_stdout_line(capsys)
    assert spark.read.parquet(features_path).filter("size(features) = 3").count() == 24

    feature_args = [
        "--features",
        features_path,
        "--widths",
        "m=3",
        "--test-manifest",
        f"{trees[1]}/test.csv",
    ]
    main(
        [
            "cross-validate",
            *label_args,
            *feature_args,
            "--folds",
            "2",
            "--output",
            f"{tmp_path}/folds",
        ]
    )
    assert (
        spark.read.parquet(f"{last_stdout_line(capsys)}/report")
        .select("n", "accuracy")
        .collect()
        == [(10, 1.0)] * 2
    )
    explain_args = [
        "--onnx",
        f"{tmp_path}/model/classifiers",
        "--input-size",
        "31",
        "--patch",
        "16",
    ]
    main(
        [
            "explain-model",
            *image_args,
            *label_args,
            *explain_args,
            "--output",
            f"{tmp_path}/maps",
        ]
    )
    assert (
        spark.read.parquet(last_stdout_line(capsys))
        .filter("size(drops) = 4 AND top_patch = 0")
        .count()
        == 20
    )


def test_evaluate_loads_metrics_from_driver_only_module(
    spark, awkward, tmp_path, capsys, monkeypatch
):
    (tmp_path / "my_metrics.py").write_text(
        "def rows(labels, logits): return len(labels)\nALL = {'rows': rows}"
    )
    monkeypatch.syspath_prepend(tmp_path)
    score_args = ["--scores", f"{awkward}/epoch_scores.parquet", "--by", "split"]
    main(
        [
            "evaluate",
            *score_args,
            "--metrics",
            "my_metrics:ALL",
            "--output",
            f"{tmp_path}/report",
        ]
    )
    assert (
        spark.read.parquet(f"{last_stdout_line(capsys)}/values")
        .filter("value = n")
        .count()
        == 2
    )


def test_audit_prints_findings(trees, capsys):
    main(["audit", *trees])
    assert "|    test|      3|no_file|    lost|" in capsys.readouterr().out


def test_prepare_reads_ingested_photos(trees, tmp_path, capsys):
    main(["ingest-photos", *trees[:2], "--output", f"{tmp_path}/photos"])
    assert last_stdout_line(capsys) == "24 rows stored, 0 quarantined"
    main(
        [
            "prepare",
            *trees,
            "--ingested",
            f"{tmp_path}/photos",
            "--views",
            "2",
            "--output",
            f"{tmp_path}/dataset",
        ]
    )
    assert {"|train|   16|", "|valid|    4|", "| test|    6|"} <= set(
        capsys.readouterr().out.splitlines()
    )


def test_jobs_share_decoded_photo_cache(trees, tmp_path, capsys):
    for output in ("first", "second"):
        cache_args = ["--cache", f"{tmp_path}/cache", "--photos-per-chunk", "12"]
        main(
            [
                "prepare",
                *trees,
                *cache_args,
                "--views",
                "2",
                "--output",
                f"{tmp_path}/{output}",
            ]
        )
        assert {"|train|   16|", "|valid|    4|", "| test|    6|"} <= set(
            capsys.readouterr().out.splitlines()
        )
        assert len(list(tmp_path.glob("cache/*/*.committed"))) == 2


def test_predict_rerun_reuses_committed_parts(trees, pretrained, tmp_path):
    options = [
        "--networks",
        "vgg@29",
        "--lines-per-part",
        "2",
        "--output",
        str(tmp_path),
    ]
    for _ in range(2):
        main(["predict", *trees[:2], "--checkpoints", pretrained, *options])
        assert len(list(tmp_path.glob("parts/*.committed"))) == 2


def test_watch_photos_ingests_fetched_photos(spark, trees, tmp_path):
    urls = [
        (name, Path(trees[1], f"images/{name}.jpg").as_uri())
        for name in ("t1", "t2", "lost")
    ]
    spark.createDataFrame(urls, "image_id string, url string").write.parquet(
        f"{tmp_path}/urls"
    )
    main(
        [
            "fetch",
            "--urls",
            f"{tmp_path}/urls",
            "--schemes",
            "file",
            "--output",
            f"{tmp_path}/store",
        ]
    )
    main(
        [
            "watch-photos",
            "--data",
            f"{tmp_path}/store",
            "--output",
            f"{tmp_path}/photos",
        ]
    )
    accepted_df = read_ingested_photos(spark, f"{tmp_path}/photos").accepted
    assert sorted(accepted_df.select("image_id", "width").collect()) == [
        ("t1", 9),
        ("t2", 9),
    ]


def test_watch_frames_and_watch_logs(spark, pretrained, tmp_path, capsys):
    rows_by_table = {
        "leaf_images": [("a", made_up.at(0), 1, 1, 1, b"x")],
        "train_steps": [("run", 7, 0, 16, 0.25, 0.125, made_up.at(0))],
    }
    for name, rows in rows_by_table.items():
        (tmp_path / name).mkdir()
        made_up.write_table(tmp_path / name, name, rows)
    network_args = ["--checkpoints", pretrained, "--networks", "vgg@29"]
    main(
        [
            "watch-frames",
            "--folder",
            f"{tmp_path}/leaf_images",
            *network_args,
            "--output",
            f"{tmp_path}/diagnoses",
        ]
    )
    assert read_diagnoses(spark, f"{tmp_path}/diagnoses").collect() == [
        ("a", "vgg", 29, "healthy", *[0.25] * 4)
    ]
    main(
        [
            "watch-logs",
            "epoch-losses",
            "--folder",
            f"{tmp_path}/train_steps",
            "--output",
            f"{tmp_path}/losses",
        ]
    )
    assert "|run|    0|    16|0.25|        7|  0.125|" in capsys.readouterr().out


def test_readme_example_runs(spark, sample, capsys):
    example = (
        (Path(__file__).parents[1] / "README.md")
        .read_text()
        .split("```python")[1]
        .split("```")[0]
    )
    exec(example.replace('"tables"', repr(sample)), {})
    assert {"densenet", "resnet", "top_logit"} <= set(
        capsys.readouterr().out.replace("|", " ").split()
    )


def test_user_error_exits_with_message_instead_of_traceback(
    trees, awkward, tmp_path, capsys
):
    unknown_model_args = [
        "--checkpoints",
        f"{awkward}/checkpoints.parquet",
        "--model",
        "x",
    ]
    with pytest.raises(SystemExit) as exc_info:
        main(["train", *trees, *unknown_model_args, "--output", str(tmp_path)])
    assert exc_info.value.code == 1 and "no checkpoint" in capsys.readouterr().err


@pytest.mark.parametrize("name", QUERIES)
def test_query_writes_output_for_empty_tables(spark, empty, tmp_path, capsys, name):
    main(["query", name, "--tables", empty, "--output", str(tmp_path)])
    fixed_row_counts = {"class_distribution": 4, "split_sizes": 3, "checkpoint_io": 36}
    assert spark.read.parquet(last_stdout_line(capsys)).count() == fixed_row_counts.get(
        name, 0
    )
