"""lexifact: learning jobs over large text and ratings tables, written as Spark DataFrame plans.

The package trains and applies three models whose state lives in ordinary distributed tables:

* multi-label multinomial Naive Bayes count tables over labelled text lines,
* one-vs-rest logistic regressions on hashed words, trained by sharded SGD with lazy L2 decay,
* low-rank factorization of a sparse ratings matrix by stratified distributed SGD (DSGD).

Modules:

* ``functions`` - column expressions (tokenizer, category labels, Java string hash, seeded hashes).
* ``sources``   - readers and writers for the line formats the jobs consume and produce.
* ``operators`` - DataFrame -> DataFrame building blocks for each model.
* ``plans``     - end-to-end jobs over a folder of tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
