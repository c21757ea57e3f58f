"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (DataFrames and column names in,
DataFrame out) and the job that applies it to the tables of a data folder:

==================  ===========================================================================
quality             kernel ridge quality scores on document statistics, calibrated
similarity_join     exact set-similarity join of shingled documents and its components
line_templates      boilerplate lines found as recurring line templates
chunk_dedup         equal texts found by comparing recipes of content-defined chunks
decontaminate       multi-pattern search for benchmark passages
token_counts        token counts of every prefix of a text
sharding            balanced shards through a versioned map of virtual slots
repeated_passages   byte-exact removal of passages repeated across documents
url_filter          host and path rules with a trained classifier for the rest
mixing              sources mixed to target weights in fixed-length blocks
fill_in_middle      texts rearranged for filling in the middle
periodic_runs       stretches of a text in which a few words repeat
nearest_vectors     nearest neighbours of many vectors by multi-probe hashing
==================  ===========================================================================
"""
