"""Batch jobs over action logs, user profiles and archives of small files, on Spark.

Subpackages:

* ``sources``: text lines, Avro containers, whole files, stored tables;
* ``sinks``: Avro records, key/value text lines, overwrite guard;
* ``functions``: tokens, text decoding, checksums, path parts;
* ``operators``: parsing, conforming, joins, counts, graphs, similarity;
* ``plans``: the end-to-end jobs;
* ``streaming``: the same jobs over files as they land.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few Python UDFs of the library are shipped to executors together with
# their code, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
