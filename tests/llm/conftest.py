import pytest

#: A table of texts with the awkward rows every operator has to take: null, empty, repeated and very long ones,
#: a null id, and columns named like those the operators work with.
LONG = " ".join(f"word{i}" for i in range(30_000))
SCHEMA = "doc_id long, text string, lang string, source string, size long, component long, label int, kinds string"


@pytest.fixture(scope="session")
def documents(spark):
    def build(texts: list[tuple], lang: str = "en", source: str | None = "a"):
        return spark.createDataFrame([(i, t, lang, source, -1, -1, 5, "x") for i, t in texts], SCHEMA)
    return build


@pytest.fixture(scope="session")
def odd(documents):
    return documents([(1, None), (2, ""), (3, " \n\t"), (4, LONG), (5, "one"), (5, "one"), (None, "no id at all"), (None, None)])


@pytest.fixture(scope="session")
def empty(documents):
    return documents([]).limit(0)
