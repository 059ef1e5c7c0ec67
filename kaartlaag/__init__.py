"""kaartlaag: civic and geospatial open data turned into map layers, on Spark.

Sources read CSV, GeoJSON, zipped shapefiles, XML feeds and database tables;
functions and operators reshape attributes, derive stable ids, join the
building and address register, clean and reproject geometry and aggregate;
plans compose them into layer jobs; sinks write Parquet layers, GeoJSON and
JSON-LD; streaming keeps live layers current.
"""

import sys

from pyspark import cloudpickle

# The few Python helpers that run on executors (collection WKT, name folding,
# shapefile decoding) are shipped by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
