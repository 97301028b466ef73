"""Named jobs. Each job takes a session and the folder of source tables and
returns a lazy DataFrame; the DataFrame-level logic lives beside it so that it
composes with ``DataFrame.transform``."""
