"""Each job with a ``<job>.sql`` file beside it returns what that DuckDB SQL returns."""

import importlib

import pytest

from lessonlens import plans
from rowcompare import assert_same, duck

MODULES = ["lessonlens.plans.usage", "lessonlens.plans.catalog", "lessonlens.plans.activity",
           "lessonlens.plans.recommender", "lessonlens.plans.ingest", "lessonlens.plans.applog",
           "lessonlens.plans.classifier", "lessonlens.plans.scores", "lessonlens.plans.engagement",
           "lessonlens.plans.ratings", "lessonlens.plans.recommendations", "lessonlens.plans.viewing",
           "lessonlens.plans.faces", "lessonlens.plans.privacy", "lessonlens.sources.tables",
           "lessonlens.streaming.jobs", "lessonlens.streaming.learners"]

# SQL files that state the result of a job with another name.
SHARED = {
    "word_count_stream": "word_count",
    "late_activity_stream": "late_activity",
    "course_watch_totals_stream": "course_watch_totals",
    "recommender_scorecard_stream": "recommender_scorecard_all_days",
}


def _job(name):
    for module in MODULES:
        found = getattr(importlib.import_module(module), name, None)
        if callable(found):
            return found
    return None


CASES = sorted([(n, n) for n in plans.available() if _job(n) is not None] + list(SHARED.items()))


def test_every_sql_file_has_a_job():
    unused = set(plans.available()) - {sql for _, sql in CASES}
    assert not unused


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_its_sql(spark, sf_dir, job, sql):
    assert_same(_job(job)(spark, sf_dir), duck(sf_dir, plans.reference_sql(sql)))
