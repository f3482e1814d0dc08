"""Every corpus job over tables without rows."""

import pytest

from affinity.llm import jobs
from tests.support import data_dir

JOBS = [
    jobs.page_archives, jobs.benchmark_leaks, jobs.personal_data_report, jobs.quality_scores, jobs.source_mix, jobs.toxic_documents,
    jobs.near_duplicate_documents, jobs.document_shards, jobs.nearest_vectors, jobs.secrets_report,
    jobs.document_languages, jobs.compressed_vectors, jobs.whitened_vectors,
]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_rows_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0
