"""Small made-up corpora with the odd rows that every job must take."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, source string, row string, shard string, hits int, size string"


def prose(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdeiounrst") for _ in range(rnd.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict:
    """Id to text; made up for the tests."""
    long = prose(1, 300)
    words = long.split()
    near = " ".join(words[:150] + ["changed"] + words[151:])
    near_near = " ".join(near.split()[:40] + ["again"] + near.split()[41:])
    return {
        1: long,
        2: long,
        3: near,
        4: near_near,
        5: prose(2, 250) + "\n" + long[200:900],
        6: prose(3, 4),
        7: "",
        8: None,
        9: "  \n\t ",
        10: prose(4, 3000),
        11: "été ÉTÉ 日本 " * 60,
        12: "!!! ??? ...",
        13: prose(5, 4),
    }


@pytest.fixture(scope="session")
def corpus(spark, texts):
    rows = [(i, t, ("a", "b", None)[i % 3], "x", "y", 1, "z") for i, t in texts.items()]
    rows += [(None, prose(9, 30), "a", None, None, None, None), rows[4]]  # no id; a repeated row
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)
