"""peakreel: find the most-played moments of videos in playback logs, on Spark.

The package ranks on-demand programs by distinct viewers, counts playback per
minute of media time, picks each title's peak minutes as clips, writes clip
manifests and a render plan, and selects timeline samples along those clips.
Everything is expressed as DataFrame operations over all titles at once.

Layout:

* ``functions``  column expressions (media time parsing, time text, paths, JSON)
* ``sources``    table schemas, readers and writers
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs over a folder of tables, one function per job
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
