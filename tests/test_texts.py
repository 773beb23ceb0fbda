import pytest

from shelfwise.plans import texts, texts_sql
from tests.compare import assert_same_rows

CASES = [(texts.text_stats, texts_sql.TEXT_STATS_SQL), (texts.word_frequency, texts_sql.WORD_FREQUENCY_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, root, job, sql):
    assert_same_rows(job(spark, root), duck, sql)
