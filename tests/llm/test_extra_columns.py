"""Test that operators returning full rows pass extra input columns through unchanged."""

import pytest
from pyspark.sql import functions as F

from hearthstat.llm.language_id import identify_languages, train_language_model
from hearthstat.llm.mixing import mix_sources, plan_mix, repeating_weights
from hearthstat.llm.near_dedup import drop_near_duplicates
from hearthstat.llm.pii import sanitise
from hearthstat.llm.substring_dedup import remove_repeated_passages
from hearthstat.llm.tables import SCHEMAS
from tests.llm.corpus import make_df, generate_distinct_words

OPERATORS = {
    "languages": lambda df: identify_languages(df, train_language_model(df)),
    "near_duplicates": drop_near_duplicates,
    "passages": remove_repeated_passages,
    "personal_data": sanitise,
    "planned_mix": lambda df: plan_mix(df, repeating_weights([1])),
    "mix": lambda df: mix_sources(df, repeating_weights([1])),
}
# Case variants of internal column names, plus names that Spark misparses unless they are quoted.
EXTRA_COLUMN_NAMES = [
    *"Version TEXT_HASH Found Text_Key Copy Quota Row Count".split(),
    "meta.url",
    "a `b`",
]


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns(spark, name):
    # The email address is synthetic.
    texts = [
        (1, generate_distinct_words("w", 30)),
        (1, "write to nobody@mail.example"),
        (2, generate_distinct_words("w", 30)),
    ]
    docs_df = make_df(
        spark, [(*pair, "en", "web", None) for pair in texts], SCHEMAS["documents"]
    )
    tags = F.create_map(F.lit("key"), F.array(F.lit(1))).alias("tags")
    result_rows = OPERATORS[name](
        docs_df.select("*", tags, *(F.lit(n).alias(n) for n in EXTRA_COLUMN_NAMES))
    ).collect()
    assert result_rows
    assert all(
        [row[n] for n in EXTRA_COLUMN_NAMES] == EXTRA_COLUMN_NAMES
        and row.tags == {"key": [1]}
        for row in result_rows
    )
