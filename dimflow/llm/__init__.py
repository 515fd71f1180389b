"""Operators for preparing language-model training data.

Each module holds one operator over the corpus tables and the job that runs it:

    quality        weakly supervised quality rules with estimated accuracies
    toxicity       clause grammar for insults, threats and their context
    near_duplicates  chosen-path similarity join on word shingles
    repeated_text  removal of passages that occur elsewhere
    packing        best-fit packing of documents into fixed-length sequences
    token_files    compressed token-id files with single-document access
    language_model n-gram counts in a log-frequency Bloom filter
    segmentation   n-best SentencePiece segmentation and decoding
    vector_search  exact top-k inner products with KD-trees
    chat           chat formatting with attachments and a loss mask
    importance     draw of documents that resemble a target corpus
    whitening      whitened principal components of embeddings
    secrets        credentials in plain and encoded text
    words, tokens  helpers shared by the operators
"""
