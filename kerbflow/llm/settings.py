"""Production settings shared by the corpus queries and the corpus pipeline."""

# Documents are assigned to folds by the CRC-32 of their id. Each model holds out one fold.
FOLDS = 5
QUALITY_HELD_OUT_FOLD = 0
LANGUAGE_MODEL_HELD_OUT_FOLD = 1

MIN_QUALITY = 0.3
NEAR_DUPLICATES = {"shingle_words": 3, "radius": 2}
REPEAT_BYTES = 100
# A source's sampling weight is the square root of its size, times its emphasis factor if set.
MIXTURE = {
    "temperature": 2.0,
    "emphasis": {"src1": 3.0, "src2": 2.0, "src3": 0.5, "src4": 0.25},
    "epochs": 1.0,
}

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

FREQUENT_PHRASES = {"max_words": 4, "min_count": 30}
COLLOCATIONS = {"top": 2000, "subsumed_percent": 80}
MIN_RUN_WORDS = 12
