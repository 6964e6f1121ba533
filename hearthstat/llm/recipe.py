"""Training corpus configuration shared by the reports and the pipeline."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKENIZER = "word_bpe_49k.json"

# Weights are assigned to sources round-robin. The total budget is 1.5 times the corpus word count,
# and each source is capped at two epochs.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

# A score of 0.5 means that a text's closest pairwise language comparison was a tie.
MIN_LANGUAGE_SCORE = 0.55


def is_held_out() -> Column:
    """Flag the 20% of documents that are held out from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
