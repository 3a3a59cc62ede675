"""Reports and jobs by topic, each a DataFrame-to-DataFrame function.

audits, location, severity, temporal, slots (vehicles and factors), combined,
approx (estimates) and streets (networks) report on the crash data; feed,
warehouse, quarantine, exports and loads cover the feed, the loaded table and
the daily load. Each module keeps the reference SQL of its reports beside them.
"""
