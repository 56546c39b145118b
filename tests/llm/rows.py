"""Small made-up documents with the odd rows that every text operator must stand."""

SCHEMA = "doc_id long, text string, lang string, source string, place string, n long, size long"


def odd_documents(spark, texts=()):
    """``texts`` after a null text, empty and blank texts, one very long text and
    exact repeats, with extra columns whose names operators also use inside."""
    rows = [None, "", " \t\n", "one", "one", "word " * 30_000, "Tab\there  and there", "tab here and there"]
    rows += texts
    return spark.createDataFrame([(i, t, None, "s", "x", None, 1) for i, t in enumerate(rows)], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
