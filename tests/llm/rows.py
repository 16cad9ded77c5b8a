"""Small document tables with odd rows, made up for the tests."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, row string"
WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ironwood juniper katsura larch maple oak pine".split()


def prose(n: int, start: int = 0) -> str:
    return " ".join(WORDS[(start + i * i + i // 7) % len(WORDS)] + str((start + i) % 97) for i in range(n))


def documents(spark, texts, sources=("b", "a", None, "é")):
    """One document per text; the last three columns clash with names that operators use."""
    rows = [
        (i, text, "en", sources[i % len(sources)], len(text or ""), "x", None, "y") for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \t\n", "one", "one", "a b c", prose(40), prose(40), prose(3000), "é ß 漢字 🎉\u00a0x", "\x00", "." * 5000]
