"""Quality filtering: a Kneser-Ney language model trained on the corpus, perplexity scoring, and filter rules."""
