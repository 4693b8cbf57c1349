"""starmart: a star-schema ETL and analytics library for music-streaming app logs, built on Spark.

Raw app events and song-catalogue records are typed into staging tables, checked against declared
column rules, turned into a songplays fact with users, songs, artists and time dimensions, kept current
with keyed upserts, and reported on. Every transform is a DataFrame -> DataFrame function, so Catalyst
plans the work and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
