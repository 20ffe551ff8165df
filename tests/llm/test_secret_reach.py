"""Parts of a credential beside long ones."""

import pytest
from pyspark.sql import functions as F

from faultsift.llm.secret_links import find_secrets
from faultsift.llm.spans import listed


@pytest.mark.parametrize("gap, linked", [(20, True), (240, True), (241, False)])
def test_parts_are_linked_across_long_ones(spark, gap, linked):
    # Made-up credentials.
    token = "aB3dE5gH7jK9" * 50
    space = " " + "." * (gap - 2) + " "
    texts = [f"{token}{space}user=bob", f"user=bob{space}{token}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.f for r in find_secrets(docs).select("doc_id", listed(F.col("found")).alias("f")).collect()}
    end = 600 + gap
    both = {0: f"opaque:0:600,account:{end}:{end + 8}", 1: f"account:0:8,opaque:{8 + gap}:{608 + gap}"}
    assert found == (both if linked else {0: "", 1: ""})
