SELECT * EXCLUDE (archive) FROM dated_archives WHERE archive = 'features'
