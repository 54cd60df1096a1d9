import pytest

from visionframe.llm.tables import SCHEMAS
from visionframe.runtime import create_small_dataframe
from visionframe.sources.tables import get_table_path


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("empty-corpus"))
    for name, schema in SCHEMAS.items():
        create_small_dataframe(spark, [], schema).write.parquet(
            get_table_path(corpus_dir, name)
        )
    return corpus_dir
