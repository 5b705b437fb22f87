"""Executors don't need the package: the jobs run where only the driver can import it."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from lakeshore.session import build_session
from lakeshore.llm import corpus_jobs
import corpus_pipeline
spark = build_session("local[4]")
for job in (corpus_jobs.model_scores, corpus_jobs.graded_documents, corpus_jobs.languages, corpus_pipeline.run):
    print("rows", job(spark, {data!r}).count())
"""


def test_jobs_run_without_the_package_on_executors(tmp_path):
    script = SCRIPT.format(root=ROOT, data=os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.stdout.count("rows") == 4, done.stderr[-3000:]
