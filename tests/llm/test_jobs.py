"""Check corpus jobs against their SQL equivalents on the sample tables."""

import pytest

from ludomart.llm import jobs
from ludomart.llm.sql import get_equivalent_sql
from tests.llm.corpus import assert_matches_sql


@pytest.mark.parametrize(
    "job",
    ["url_verdicts", "nearest_vectors", "vector_duplicates", "document_duplicates"],
)
def test_job_matches_equivalent_sql(spark, sample_dir, job):
    assert_matches_sql(
        getattr(jobs, job)(spark, sample_dir), get_equivalent_sql(job), sample_dir
    )
