"""Jobs over the landed tables of one folder.

Each job takes a session and the folder holding the landed tables and
returns the result as a lazy DataFrame; jobs that store tables write them
under the session's shared checkpoint folder and return the stored rows.
"""
