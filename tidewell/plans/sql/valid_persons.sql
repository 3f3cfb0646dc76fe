{{valid_persons}}
