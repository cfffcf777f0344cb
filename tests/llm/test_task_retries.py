"""Tests that mid-task failures, such as executor loss, do not affect the results."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from random import Random

from pyspark import TaskContext
from pyspark.sql import functions as F

from tarmac.llm import line_templates, near_duplicates, warc
from tarmac.session import build_local_session
from tests.comparing import assert_rows_equal
from tests.llm.corpora import create_documents_df, random_text


def inject_first_attempt_failure(df):
    """Return the same rows, but fail each reading task's first attempt before it completes."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("stopped by the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def check_with_failing_tasks(folder):
    retry_conf = {
        "spark.master": "local[4,2]",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    spark = build_local_session(4, retry_conf)
    spark.sparkContext.setLogLevel("OFF")
    footer = random_text(Random(-1), 12)
    bodies = [random_text(Random(n % 20), 3000) for n in range(40)]
    rows = [(doc_id, f"{body}\n{footer}") for doc_id, body in enumerate(bodies)]
    docs_df = inject_first_attempt_failure(create_documents_df(spark, rows))

    pages_df = docs_df.toDF("page_id", "html").withColumn("url", F.lit("about:blank"))
    assert_rows_equal(
        warc.read_pages(warc.write_archives(pages_df, folder), folder).drop("url"), rows
    )
    assert_rows_equal(
        line_templates.drop_recurring_lines(docs_df).select("doc_id", "text"),
        [(doc_id, bodies[doc_id] if doc_id % 20 else text) for doc_id, text in rows],
    )
    assert_rows_equal(near_duplicates.drop_near_duplicates(docs_df), rows[:20])


def test_task_retries_do_not_drop_or_duplicate_rows(tmp_path):
    # Use a subprocess: the shared SparkSession never retries tasks, and a process can have only one.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(check_with_failing_tasks, str(tmp_path / "archive")).result()
