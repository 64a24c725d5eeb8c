"""Production settings shared by the built-in queries and the corpus pipeline."""

from airtally.llm.learning import Holdout

# Minimum length, in bytes, for a repeated passage to count as a duplicate.
MIN_PASSAGE_BYTES = 100

# Lines that appear in at least this many documents are treated as boilerplate.
MIN_DOCUMENTS_PER_LINE = 10

# Words per shingle, and the maximum Hamming distance between the fingerprints of near-duplicate documents.
SHINGLE_WORDS, BIT_DISTANCE = 3, 2

# A document is contaminated if it shares an n-gram of this many words with a benchmark item.
BENCHMARK_NGRAM_SIZE = 10

# Maximum document length, in tokens, that fits the model's context window.
MAX_CONTEXT_TOKENS = 512

# Holdout folds used to evaluate each classifier.
QUALITY_HOLDOUT = Holdout(fold=1, n_folds=3)
TOXICITY_HOLDOUT = Holdout(fold=0, n_folds=5)

# Data mix: weights cycled over the sources, budget relative to the corpus size, and maximum epochs per document.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MIX_EPOCHS = 2
