-- Every raw ping, with blanks as null.
SELECT nullif(COLUMNS(* EXCLUDE (file_name)), ''), file_name FROM pings
