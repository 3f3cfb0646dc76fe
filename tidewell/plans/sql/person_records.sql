{{person_checks}}
