"""A table of decoded frames keyed by image id, with upserts from newer photos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.functions.paths import is_photo_path, photo_id
from visionframe.operators.keys import build_key_filter
from visionframe.runtime import materialize
from visionframe.sources.frame_table import FrameTable
from visionframe.sources.photos import decode_file_table
from visionframe.sources.tables import SCHEMAS


class FrameStore(FrameTable):
    """A frame table with the ``leaf_images`` schema."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, SCHEMAS["leaf_images"])

    def merge_photos(self, files: DataFrame) -> DataFrame:
        """Upsert the photos in ``files``: insert new ids, and replace stored frames that are older or invalid.

        Returns the ``action``, ``inserted`` or ``replaced``, for each changed id. The index prunes the scan to data
        files that may contain these ids, and the stored ids, timestamps and validity flags determine the candidates.
        Only candidates are decoded, and pixels are read only from files with a replaced frame. The merge is idempotent.
        """
        path = F.col("path")
        source_df = materialize(
            files.filter(is_photo_path(path)).select(
                path, "modified_at", photo_id(path).alias("image_id")
            )
        )
        target_df = self.with_facts(self.files_near(source_df)).select(
            "image_id", "taken_at", "file", "sound"
        )
        should_upsert = (
            F.col("file").isNull()
            | ~F.col("sound")
            | (F.col("modified_at") > F.col("taken_at"))
        )
        candidates_df = materialize(
            source_df.join(target_df, "image_id", "left")
            .filter(should_upsert)
            .select("path", "image_id", "file")
        )

        with self.change() as transaction:
            for photos in decode_file_table(
                build_key_filter(candidates_df.select("path"))(files)
            ):
                transaction.add(
                    photos.filter("decoded").withColumnRenamed(
                        "modified_at", "taken_at"
                    )
                )
            upserted_df = materialize(
                candidates_df.join(transaction.added(), "image_id", "left_semi")
            )
            transaction.remove(upserted_df.dropna(subset="file"))
        action = F.when(F.col("file").isNull(), "inserted").otherwise("replaced")
        return upserted_df.select("image_id", action.alias("action"))
