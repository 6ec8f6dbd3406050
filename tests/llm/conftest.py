import pytest

# Texts made up for these tests: equal, nearly equal, empty, missing, one very long word, several lines.
LINES = [f"line {k} " + " ".join(f"w{k}x{j}" for j in range(12)) for k in range(12)]
ROWS = [
    (1, "\n".join(LINES)), (2, "\n".join(["another start", *LINES[1:], "another end"])), (3, "\n".join(LINES)), (4, ""), (5, None),
    (6, "Größe 'll don't  wait\t\n  für 12345 naïve 漢字かな 🙂🙂 x"), (7, "A" * 5000), (8, "\n".join(LINES) + " "), (9, "one"), (9, "one"), (None, "no id here"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Rows with an extra column named like a result."""
    return spark.createDataFrame([(i, t, "kept") for i, t in ROWS], "doc_id long, text string, shard string").repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, shard string")
