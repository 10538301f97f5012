"""Full-document scoring with a GRU language model trained on the corpus."""
