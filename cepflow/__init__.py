"""cepflow: a PySpark library that turns postal-address extracts into one clean
table of Brazilian postal codes (CEP), plus the reports and streams built
around that table.

Subpackages:

* ``functions``  -- Column-to-Column helpers (id parsing, CEP cleaning, labels).
* ``operators``  -- DataFrame-to-DataFrame steps (cleaning, joins, hierarchy,
  data-quality reports, lookup analytics, street-type model).
* ``sources``    -- stored files, ZIP archives, '@'-delimited readers and the
  ';'-separated writer.
* ``plans``      -- whole jobs: the postal table and the extract / archive jobs.
* ``streaming``  -- Structured Streaming versions of the lookup and file jobs.
"""

import sys

from pyspark import cloudpickle

# The few functions that run in Python on executors (ZIP expansion, Unicode
# normalisation, stream state) are shipped with their code, so executors do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
