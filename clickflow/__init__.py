"""clickflow: click-log conversion modelling on Spark.

Raw ad clicks become calendar and frequency features, are cut into
time-ordered training and test sets, scored by linear or forest models,
evaluated by bootstrapped ROC-AUC and promoted through a significance gate;
live clicks are scored by a Structured Streaming job that shares the batch
feature definitions.

Sub-packages:

* ``functions``  column expressions (calendar, strict parsing, messages, statistics)
* ``operators``  DataFrame -> DataFrame building blocks (counts, ranks, models, evaluation, history)
* ``sources``    readers and writers (CSV, Parquet, message topics)
* ``plans``      end-to-end jobs composed from the operators
* ``streaming``  the micro-batch scorer
"""

__version__ = "0.1.0"
